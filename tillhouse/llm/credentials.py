"""Secret scanning that distinguishes live credentials from copied examples by their prevalence in the corpus."""

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    inline,
    monotonically_increasing_id,
    sort_array,
    struct,
    transform,
    when,
)

from tillhouse.llm.corpus import apply_text_udf
from tillhouse.operators.joins import lookup_join
from tillhouse.session import materialize


class Detector(NamedTuple):
    """A regex whose only capture group is the secret. Secrets shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    min_length: int
    is_base: bool


# Matches from base detectors are always reported. Other matches are reported only if classified as live.
DETECTORS = (
    Detector(
        "assign",
        "(?i:password|passwd|secret|token|api_?key)[\"']? *[:=] *[\"']?([A-Za-z0-9+/_.=-]+)",
        8,
        True,
    ),
    Detector("access", r"(AKIA[A-Z0-9]+)", 16, True),
    Detector("hex", r"([0-9a-f]{32,})", 32, True),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s([A-Za-z0-9+/=\s]+[A-Za-z0-9+/=])",
        40,
        False,
    ),
    Detector("web_token", r"\b(eyJ[\w-]{8,1000}\.[\w-]{8,}\.[\w-]{8,})", 30, False),
    Detector("url_password", r"://[^\s:/@]+:([^\s:/@]+)@", 8, False),
    Detector(
        "prefixed",
        r"\b((?:gh[opsur]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]+)",
        20,
        False,
    ),
    Detector("opaque", r"([A-Za-z0-9+_]{28,}=*)", 28, False),
)
# Substrings that mark a value as a placeholder rather than a real secret.
PLACEHOLDER_WORDS = (
    "example",
    "sample",
    "dummy",
    "changeme",
    "placeholder",
    "password",
    "your",
    "xxxx",
)
MIN_BITS_PER_CHARACTER = 2.5

_PATTERNS = [re.compile(detector.pattern, re.ASCII) for detector in DETECTORS]
_SPAN_FIELDS = {
    "start": "long",
    "rank": "int",
    "end": "long",
    "secret_start": "long",
    "secret_end": "long",
}
_CANDIDATE_FIELDS = {
    **_SPAN_FIELDS,
    "kind": "string",
    "is_base": "boolean",
    "digest": "binary",
    "random": "boolean",
}


def scan_secrets(
    docs: DataFrame,
    repository: str | Column,
    owner: str | Column,
    example_owners: int = 3,
    example_repositories: int = 10,
) -> DataFrame:
    """Scan each document's full text and return its ``doc_id`` and ``findings``, sorted by start offset and detector.

    A finding has the ``start`` and exclusive ``end`` of its match in code points, the ``secret_start`` and
    ``secret_end`` of the secret value, its ``kind``, ``is_base``, the ``n_owners`` and ``n_repositories`` that share
    the value across the corpus, and a ``verdict``:

    - ``example``: shared by at least ``example_owners`` owners, or by multiple owners across at least
      ``example_repositories`` repositories.
    - ``placeholder``: does not look randomly generated, or contains a placeholder word.
    - ``live``: looks random and has few owners, regardless of how many of their repositories contain it.

    Only hashes of secret values leave the scanning task. Null and empty texts have no findings. A null owner or
    repository counts as a single unknown owner or repository. Duplicate rows get the same findings without
    inflating any count, and empty input produces empty output.
    """
    candidates = apply_text_udf(
        docs,
        _scan,
        f"array<struct<{', '.join(map(' '.join, _CANDIDATE_FIELDS.items()))}>>",
    )
    scanned = docs.select("doc_id", repository, owner, candidates).toDF(
        "doc_id", "repository", "owner", "candidates"
    )
    scanned = materialize(scanned.withColumn("row", monotonically_increasing_id()))
    exploded = scanned.select("row", "repository", "owner", inline("candidates"))

    # Map-side partial aggregation at each step avoids skew, even for a value found in a third of the corpus.
    per_owner = (
        exploded.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    counts = per_owner.groupBy("digest").agg(
        F.count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )

    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    is_example = (n_owners >= example_owners) | (
        (n_owners > 1) & (n_repositories >= example_repositories)
    )
    verdict = (
        when(is_example, "example").when(col("random"), "live").otherwise("placeholder")
    )
    classified = lookup_join(exploded, counts, ["digest"], "inner").withColumn(
        "verdict", verdict
    )
    finding = struct(
        *_SPAN_FIELDS, "kind", "is_base", "n_owners", "n_repositories", "verdict"
    )
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda item: item.dropFields("rank")
    )
    findings = (
        classified.where("is_base OR verdict = 'live'")
        .groupBy("row")
        .agg(sorted_findings.alias("findings"))
    )
    return scanned.join(findings, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )


def _scan(texts: pa.Array) -> list[list[tuple]]:
    """Return each text's candidate secrets. A vectorized regex prefilter skips the slower span search for most."""
    matches = pc.match_substring_regex(
        texts, "|".join(detector.pattern for detector in DETECTORS)
    )
    return [
        list(_candidates(text.as_py())) if match else []
        for text, match in zip(texts, matches.to_pylist())
    ]


def _candidates(text: str) -> Iterator[tuple]:
    """Yield all base detector matches, plus other matches whose secret does not overlap an earlier one."""
    covered = bytearray(len(text))
    for rank, (detector, pattern) in enumerate(zip(DETECTORS, _PATTERNS)):
        for match in pattern.finditer(text):
            value, (start, end) = match[1], match.span(1)
            if len(value) >= detector.min_length and (
                detector.is_base or not any(covered[start:end])
            ):
                covered[start:end] = b"\1" * len(value)
                digest = hashlib.sha256(value.encode()).digest()[:16]
                span = match.start(), rank, match.end(), start, end
                yield *span, detector.kind, detector.is_base, digest, _looks_random(
                    value
                )


def _looks_random(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    is_mixed = any(map(str.isdigit, value)) and any(map(str.isalpha, value))
    return (
        is_mixed
        and entropy >= MIN_BITS_PER_CHARACTER
        and not any(w in value.lower() for w in PLACEHOLDER_WORDS)
    )
