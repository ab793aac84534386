"""Text quality filters, applied as a cascade in which each rule only evaluates texts that passed the earlier ones."""

import string
import time
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from tillhouse.llm.corpus import (
    bounded_sample,
    apply_text_udf,
    ship_package_to_executors,
    with_struct_fields,
)
from tillhouse.llm.words import (
    NON_WHITESPACE_TABLE,
    WHITESPACE,
    Utf8Buffer,
    build_byte_mask_table,
    mix64,
    iter_chunk_slices,
)

# A rule takes a batch of non-null texts and returns a boolean mask that is true for rejected texts.
Rule = Callable[[pa.Array], np.ndarray]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8

_SYMBOLS = build_byte_mask_table(b"#*$%&|<>")
_CAPITALS = build_byte_mask_table(string.ascii_uppercase.encode())
_DIGITS = build_byte_mask_table(string.digits.encode())
_WORD_CHARACTER_LEAD_BYTES = build_byte_mask_table(
    set(range(256)) - {*WHITESPACE, *range(0x80, 0xC0)}
)


def _count_characters(texts: pa.Array, mask_table: bytes) -> np.ndarray:
    encoded = Utf8Buffer(texts)
    return encoded.count(encoded.mask(mask_table))


def word_count(texts: pa.Array) -> np.ndarray:
    """Count the words in each text, splitting on ASCII whitespace."""
    encoded = Utf8Buffer(texts)
    return (
        encoded.count(np.diff(encoded.mask(NON_WHITESPACE_TABLE), prepend=False)) // 2
    )


def word_characters(texts: pa.Array) -> np.ndarray:
    """Count the code points in each text, excluding ASCII whitespace."""
    return _count_characters(texts, _WORD_CHARACTER_LEAD_BYTES)


def symbol_count(texts: pa.Array) -> np.ndarray:
    """Count the markup and decorative symbols in each text."""
    return _count_characters(texts, _SYMBOLS)


def duplicate_lines(texts: pa.Array) -> np.ndarray:
    """Count the non-blank lines in each text that duplicate an earlier line."""
    non_blank = (
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.binary()).to_pylist()
    )
    return np.array([len(lines) - len(set(lines)) for lines in non_blank], np.int64)


def repeated_words(texts: pa.Array) -> np.ndarray:
    """Count the words in each text covered by repeated ``REPEAT_WINDOW``-word n-grams, first occurrences included."""
    ngrams, is_complete = Utf8Buffer(texts).words().ngrams(REPEAT_WINDOW)
    keys = ngrams.hashes + np.repeat(
        mix64(np.arange(len(texts), dtype=np.uint64)), ngrams.counts
    )
    sorted_keys = np.sort(keys[is_complete])
    duplicate_keys = pa.array(sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]])
    is_repeat_start = is_complete & pc.is_in(pa.array(keys), duplicate_keys).to_numpy(
        zero_copy_only=False
    )
    covered = is_repeat_start.copy()
    for shift in range(1, REPEAT_WINDOW):
        covered[shift:] |= is_repeat_start[:-shift]
    return ngrams.sum(covered)


def count_consecutive_repeats(texts: pa.Array) -> np.ndarray:
    """Count the words in each text that repeat the previous word."""
    words = Utf8Buffer(texts).words()
    text_ids = words.owners
    is_repeat = (words.hashes[1:] == words.hashes[:-1]) & (
        text_ids[1:] == text_ids[:-1]
    )
    return np.bincount(text_ids[1:][is_repeat], minlength=len(texts))


MEASURES = {
    "n_words": word_count,
    "word_chars": word_characters,
    "n_symbols": symbol_count,
    "n_dup_lines": duplicate_lines,
    "n_repeat_words": repeated_words,
}

RULES: Mapping[str, Rule] = {
    "too_few_words": lambda texts: word_count(texts) < MIN_WORDS,
    "repeated_passages": lambda texts: 100 * repeated_words(texts)
    > MAX_REPEAT_PERCENT * word_count(texts),
    "repeated_lines": lambda texts: duplicate_lines(texts)
    > 0.5 * (pc.count_substring(texts, "\n").to_numpy() + 1),
    "stuttering": lambda texts: count_consecutive_repeats(texts)
    > 0.3 * word_count(texts),
    "symbols": lambda texts: symbol_count(texts) > 0.1 * word_count(texts),
    "shouting": lambda texts: _count_characters(texts, _CAPITALS)
    > 0.3 * word_characters(texts),
    "mostly_digits": lambda texts: _count_characters(texts, _DIGITS)
    > 0.5 * word_characters(texts),
    "short_words": lambda texts: word_characters(texts) < 2 * word_count(texts),
    "long_words": lambda texts: word_characters(texts) > 15 * word_count(texts),
}


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add a column for each metric in ``MEASURES``, computed on the full text. All are 0 for null or empty text."""

    def compute_metrics(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            [metric_fn(texts) for metric_fn in MEASURES.values()], list(MEASURES)
        )

    return with_struct_fields(
        docs,
        apply_text_udf(
            docs, compute_metrics, ", ".join(f"{name} long" for name in MEASURES)
        ),
    )


def order_rules(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> dict[str, Rule]:
    """Order the rules to minimize evaluation cost, by profiling all of them on ``sample_rows`` documents.

    Greedily picks the rule that rejects the most remaining documents per second of CPU time, so redundant rules
    run later. If no rule rejects anything, the cheapest comes first.
    """

    def profile_rules(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = [
            batch["text"][chunk].fill_null("")
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        ]
        for name, rule in rules.items():
            start = time.thread_time()
            rejected = b"".join(
                np.asarray(rule(texts), np.bool_).tobytes() for texts in chunks
            )
            yield pa.record_batch(
                {
                    "name": [name],
                    "seconds": [time.thread_time() - start],
                    "rejected": [rejected],
                }
            )

    ship_package_to_executors(docs.sparkSession)
    sample = bounded_sample(docs.select("doc_id", "text"), sample_rows)
    profiles = sample.mapInArrow(
        profile_rules, "name string, seconds double, rejected binary"
    ).collect()
    cost = {row.name: max(row.seconds, 1e-9) for row in profiles}
    rejection_masks = {
        row.name: np.frombuffer(row.rejected, np.bool_) for row in profiles
    }
    order = []
    while rejection_masks:
        order.append(
            max(
                rejection_masks,
                key=lambda name: (
                    rejection_masks[name].sum() / cost[name],
                    -cost[name],
                ),
            )
        )
        already_rejected = rejection_masks.pop(order[-1])
        rejection_masks = {
            name: rejected & ~already_rejected
            for name, rejected in rejection_masks.items()
        }
    return {name: rules[name] for name in order or rules}


def find_first_failed_rules(
    texts: pa.Array, ordered_rules: Mapping[str, Rule]
) -> np.ndarray:
    """Return the name of the first rule that rejects each text, or None. Rejected texts skip the remaining rules."""
    failed_rules = np.full(len(texts), None)
    passing_ids = np.arange(len(texts))
    for name, rule in ordered_rules.items():
        if len(passing_ids):
            rejected = np.asarray(rule(texts.take(passing_ids)), np.bool_)
            failed_rules[passing_ids[rejected]] = name
            passing_ids = passing_ids[~rejected]
    return failed_rules


def judge_quality(
    docs: DataFrame, rules: Mapping[str, Rule] = RULES, sample_rows: int = 2000
) -> DataFrame:
    """Add ``kept`` (true if the full text passes every rule) and ``rejected_by`` (the first rule it fails).

    The sample only determines rule order and never affects ``kept``. If a text fails several rules, the one reported
    depends on profiled timings. Null is treated as empty text, which has too few words. Each row is evaluated
    independently, including duplicates. Empty input produces empty output.
    """
    ordered_rules = order_rules(docs, rules, sample_rows)
    evaluated = docs.withColumn(
        "rejected_by",
        apply_text_udf(
            docs, lambda texts: find_first_failed_rules(texts, ordered_rules), "string"
        ),
    )
    return evaluated.withColumn("kept", isnull("rejected_by"))
