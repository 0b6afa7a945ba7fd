"""Test that executor-side code is pickled by value, so executors do not need this package installed."""

import subprocess
import sys

from pyspark import cloudpickle

from tallywick.llm import (
    language_id,
    language_model,
    licenses,
    merkle_manifest,
    neighbours,
    signatures,
    spill_counts,
    tallies,
    terms,
    token_alignment,
    token_store,
    web_archive,
)

EXECUTOR_CODE = {
    language_id: "LanguageModel _cut_stretches _train _average",
    language_model: "_byte_grams _word_keys",
    licenses: "_scan _rate",
    merkle_manifest: "_build_block _prove_in_block",
    neighbours: "_Layout _search_cells",
    signatures: "Signatures",
    spill_counts: "_merge_lots _list_totals _contribute",
    tallies: "_tally _sum_copied",
    terms: "_tally _count",
    token_alignment: "_Aligner _align",
    token_store: "_compress _write_shards _read_shards",
    web_archive: "_write_bundles _read_frames",
}


def test_executor_code_unpickles_without_package_installed():
    executor_objects = [
        getattr(module, name)
        for module, names in EXECUTOR_CODE.items()
        for name in names.split()
    ]
    unpickle_script = "import pickle, sys; sys.modules['tallywick'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", unpickle_script],
        input=cloudpickle.dumps(executor_objects),
        check=True,
    )
