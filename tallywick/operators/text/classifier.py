"""Classify files by subject with complement naive Bayes (Rennie et al., 2003).

Each subject is scored by how poorly all *other* subjects fit a file, which reduces the bias toward majority
classes. The model is stored as two tables, so the vocabulary size does not need to be capped.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, desc, expr, lit, log, log1p

from tallywick.operators.joins import lookup
from tallywick.sources.scratch import Snapshot, snapshot


@dataclass(frozen=True)
class SubjectModel:
    """Model weights: ``evidence`` per observed word-subject pair, and a per-subject ``base`` for any known word."""

    words: Snapshot
    subjects: Snapshot
    commonest: str | None

    @classmethod
    def train(cls, counts: DataFrame, labels: DataFrame) -> "SubjectModel":
        """Fit the model on the counts ``(file_id, word, n)`` of the files in ``labels (file_id, subject)``."""
        labelled = lookup(counts, labels.select("file_id", "subject"), ["file_id"])
        weights = labelled.groupBy("word", "subject").agg(
            F.sum(log1p("n")).alias("weight")
        )
        with snapshot(weights, total=F.sum("weight")) as stored:
            by_word = stored.rows.groupBy("word").agg(
                F.sum("weight").alias("total"),
                expr("collect_list(struct(subject, weight)) AS seen"),
            )
            evidence_sql = "transform(seen, s -> struct(s.subject, ln((total + 1) / (total - s.weight + 1))))"
            words = snapshot(by_word.selectExpr("word", f"{evidence_sql} AS evidence"))
            complement = lit(stored.measures["total"]) - F.sum("weight")
            subjects = snapshot(
                stored.rows.groupBy("subject").agg(
                    log(complement + words.n_rows).alias("base")
                )
            )
        majority_class = (
            labels.groupBy("subject").count().orderBy(desc("count"), "subject").first()
        )
        return cls(
            words, subjects, majority_class["subject"] if majority_class else None
        )

    def predict(self, counts: DataFrame, files: DataFrame) -> DataFrame:
        """Add ``predicted`` to ``files``. Files with no known words get the most frequent training subject."""
        file_counts = lookup(counts, files.select("file_id"), ["file_id"], "semi")
        in_vocab = lookup(file_counts, self.words, ["word"])
        # Append an entry with a null subject to sum the weight of the file's known words in the same pass.
        entries = in_vocab.selectExpr(
            "file_id", "n", "inline(array_append(evidence, NULL)) AS (subject, support)"
        )
        sums = entries.groupBy("file_id", "subject").agg(
            expr("sum(log1p(n) * nvl(support, 1)) AS support")
        )
        file_weight = expr("max(if(subject IS NULL, support, NULL))").over(
            Window.partitionBy("file_id")
        )
        scores = lookup(
            sums.withColumn("length", file_weight), self.subjects, ["subject"]
        )
        predictions = scores.groupBy("file_id").agg(
            expr(
                "max(struct(round(support + length * base, 9), subject)).subject AS predicted"
            )
        )
        predicted = coalesce("predicted", lit(self.commonest))
        return files.join(predictions, "file_id", "left").withColumn(
            "predicted", predicted
        )
