"""Number of tokens of every text, without tokenising the words that are one token.

In a vocabulary whose tokens never reach over the start of a word, words are
tokenised independently of each other. Before any text is read, every entry of the
vocabulary that could be a whole word is tokenised alone; those that give one token
are known for certain. Words of a text that are known count at once. Only the rest
are merged by the tokenizer, once for each word, and are then known too.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteflow.llm.tables import read

LIMIT = 4096
# Words that a Python worker remembers, at most, and their greatest length.
_KNOWN_WORDS, _KNOWN_LENGTH = 1_000_000, 64
_SPACE = "▁"  # stands for a space in the vocabulary, and for itself in texts
_SPACED_WORDS = re.compile(" ( *[^ ]+| *$)")


class TokenCounter:
    """Counts the tokens of texts as the library does for a vocabulary file."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        self.tokenizer = SentencePieceProcessor(model_file=path)
        pieces = [self.tokenizer.id_to_piece(i) for i in range(len(self.tokenizer))]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError(f"{path} has tokens of several words")
        words = [piece[1:] for piece in pieces if piece.startswith(_SPACE) and piece.strip(_SPACE)]
        self.known = {word: 1 for word, ids in zip(words, self.tokenizer.encode(words, num_threads=1)) if len(ids) == 1}
        self.known[""] = 1  # a single space at the end

    def count(self, text: str) -> int:
        text = text.replace(_SPACE, " ")
        if not text:
            return 0
        # a word takes along the spaces before it, but for one
        words = _SPACED_WORDS.findall(" " + text) if "  " in text or text[0] == " " or text[-1] == " " else text.split(" ")
        known = self.known
        new = [word for word in set(words) if word not in known]
        if not new:
            return sum(map(known.__getitem__, words))
        counts = dict(zip(new, map(len, self.tokenizer.encode(new, num_threads=1))))
        total = sum([known[word] if word in known else counts[word] for word in words])
        if len(known) < _KNOWN_WORDS:
            known.update((word, n) for word, n in counts.items() if len(word) <= _KNOWN_LENGTH)
        return total


@functools.lru_cache(1)
def _counter(path: str) -> TokenCounter:
    """One counter for all tasks that a Python worker runs, with the words it knows."""
    return TokenCounter(path)


def _count(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(path)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])
    return run


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs`` (``doc_id``, ``text``).

    ``tokenizer`` is the path of a vocabulary file that every executor can read. No
    tokens are added to a text's own, and a special token's name in a text is
    ordinary text. Null and empty texts have none; repeated rows give repeated results.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text",
                       F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"))
    return docs.mapInArrow(_count(tokenizer), "doc_id long, n_bytes long, n_tokens long")


def default_tokenizer() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of tokens of every document, and whether it is too long for a sequence of 4,096."""
    counts = count_tokens(read(spark, data_dir, "documents"), default_tokenizer())
    return counts.withColumn("over_limit", F.col("n_tokens") > LIMIT)
