"""The two tokenizers used by the text operators."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all

# A token is a run of any characters except space, tab, LF, CR and the punctuation .,:;!?*(){}[]
TOKEN_PATTERN = r"[^ \t\n\r.,:;!?*(){}\[\]]+"
# A plain word is a run of ASCII letters, digits and underscores.
PLAIN_WORD_PATTERN = r"\w+"


def tokens(text: Column | str) -> Column:
    """Extract the tokens of ``text`` in order, without case folding or Unicode normalization."""
    return regexp_extract_all(text, lit(TOKEN_PATTERN), 0)


def extract_plain_words(text: Column | str) -> Column:
    """Extract the plain words of ``text`` in order. Accented letters act as delimiters; Cyrillic yields no words."""
    return regexp_extract_all(text, lit(PLAIN_WORD_PATTERN), 0)
