"""Text cleaning: tokenisation, stop word removal and lemmatisation."""

import functools
import string

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from clipmood.functions.arrays import replace_list_values
from clipmood.functions.text import words
from clipmood.operators.lookup import WordIndex, WordTable

# Meaningless letter pairs that markup leaves behind in scraped texts.
RESIDUE_TOKENS = ("cq", "rg", "bb")
MIN_TOKENS = 3

# Lowercases ASCII letters, keeps apostrophes and maps every other byte to a space.
_NORMALIZATION_TABLE = bytes(
    ord(chr(byte).lower() if chr(byte) in string.ascii_letters + "'" else " ")
    for byte in range(256)
)


class TextCleaner:
    """Cleans texts using a stop word table (``word``) and a lemma table (``word, lemma``).

    Texts are lowercased and split into runs of ASCII letters and straight apostrophes.
    Stop words are dropped, each remaining word is replaced once by its lemma if it has one, and
    residue tokens are dropped last. The remaining tokens are joined with single spaces.
    """

    def __init__(self, stop_words: DataFrame, lemmas: DataFrame | None = None):
        entries = stop_words.select("word", lit(None).cast("string").alias("lemma"))
        if lemmas is not None:
            entries = entries.union(lemmas.select("word", "lemma").dropna())
        self._lexicon = WordTable(entries, words)

    def clean(
        self, df: DataFrame, *, min_tokens: int = MIN_TOKENS, **texts: str
    ) -> DataFrame:
        """Add a cleaned column per ``new_name="raw column"``, null below ``min_tokens`` tokens."""
        kernel = functools.partial(_clean_batch, min_tokens=min_tokens)
        outputs = {name: [input_col] for name, input_col in texts.items()}
        return self._lexicon.apply(df, kernel, "string", outputs)


def _clean_batch(lexicon: WordIndex, texts: pa.Array, min_tokens: int) -> pa.Array:
    """Clean a batch, splitting each distinct text and looking up each distinct word only once."""
    encoded_texts = texts.dictionary_encode()
    word_lists = pc.ascii_split_whitespace(_normalize_texts(encoded_texts.dictionary))
    encoded_words = word_lists.values.dictionary_encode()
    tokens = replace_list_values(
        word_lists,
        _lookup_tokens(lexicon, encoded_words.dictionary).take(encoded_words.indices),
    )
    joined = pc.binary_join(tokens, pa.scalar(" ", tokens.type.value_type))
    is_short = pc.less(tokens.value_lengths(), min_tokens)
    return pc.if_else(is_short, None, joined).take(encoded_texts.indices)


def _normalize_texts(texts: pa.Array) -> pa.Array:
    """Normalise all texts in one pass over their shared buffer, preserving their byte lengths."""
    validity, offsets, data = texts.buffers()
    buffers = [
        validity,
        offsets,
        pa.py_buffer(data.to_pybytes().translate(_NORMALIZATION_TABLE)),
    ]
    return pa.Array.from_buffers(texts.type, len(texts), buffers, offset=texts.offset)


def _lookup_tokens(lexicon: WordIndex, distinct_words: pa.Array) -> pa.Array:
    """Map each word to its token, or null if dropped. Stop words are entries with a null lemma."""
    row_indices = lexicon.rows_of(distinct_words)
    lemma = lexicon["lemma"].take(row_indices).combine_chunks()
    token = pc.if_else(row_indices.is_valid(), lemma, distinct_words)
    return pc.if_else(pc.is_in(token, pa.array(("", *RESIDUE_TOKENS))), None, token)
