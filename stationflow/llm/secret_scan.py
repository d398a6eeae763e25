"""Detect secrets in text using known patterns and tokenizer compression ratio.

A BPE vocabulary encodes natural text as long tokens, but splits random strings into tokens of one or two characters. A
low characters-per-token ratio therefore identifies a key even without a recognisable prefix or keyword. Checksums and
ids are equally random but not secret, so they are allowlisted by format first. Scanning requires no shuffle.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stationflow.llm.bpe import Vocabulary
from stationflow.llm.runtime import (
    broadcast,
    or_empty,
    pack_columns,
    apply_scalar_udf,
    unpack_columns,
)


class SecretPattern(NamedTuple):
    """A detection rule that reports matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    pattern: re.Pattern
    group: int = 0
    min_chars: int = 0


# Known patterns by kind: an assignment to a credential-like name, a cloud access key id, and a long hex string.
SECRET_PATTERNS = {
    "assign": SecretPattern(
        re.compile(
            r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
        ),
        2,
        12,
    ),
    "access": SecretPattern(re.compile(r"AKIA[A-Z0-9]{14,}")),
    "hex": SecretPattern(re.compile(r"[0-9a-f]{16,}")),
}
RANDOM_KIND = "random"

# Formats that look random but are not secrets.
ALLOWLIST_PATTERNS = {
    "MD5, SHA-1 or SHA-2": r"(?i:(?:0x)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|(?:[0-9a-f]{32}){2,4}))",
    "named checksum": r"(?:md5|sha1|sha256|sha384|sha512)[-_].+",
    "UUID": r"(?i:[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})",
    "ULID": r"[0-7][0-9A-HJKMNP-TV-Z]{25}",
    "content id": r"Qm[1-9A-HJ-NP-Za-km-z]{44}",
    "number, date or account": r"[A-Z]{0,4}[0-9+/_ETZ-]+",
}
_ALLOWLIST_REGEX = re.compile("|".join(ALLOWLIST_PATTERNS.values()))
# Part of an identifier counts as a word if it is an abbreviation, or if it has at most one run of digits and consists
# mostly of pronounceable camelCase parts.
_LETTERS_BETWEEN_DIGITS = re.compile(r"[0-9][A-Za-z]++[0-9]")
_ABBREVIATION = re.compile(r"(?:[A-Z]?[a-z]{0,8}|[A-Z]{0,8})[0-9]{0,4}")
_CAMEL_CASE_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_PRONOUNCEABLE = re.compile(r"(?i)(?=...)[^aeiouy]{0,3}(?:[aeiouy]++[^aeiouy]{0,3}+)+")
_PRONOUNCEABLE_SHARE = 0.7
# Long strings are tokenised in chunks of this size because encoding time is superlinear in pre-token length.
_CHUNK_CHARS = 512

_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, chars_per_token: double>>"
)


class Finding(NamedTuple):
    kind: str
    start: int
    end: int
    chars_per_token: float | None = None


@dataclass(frozen=True)
class SecretScanner:
    """Flags strings of at least ``min_chars`` characters as random if their ratio is below ``chars_per_token``.

    With the public rank files, random keys have 1.2 to 1.7 characters per token; long words and names have 2.5 to 5.
    """

    chars_per_token: float = 1.8
    min_chars: int = 16

    def scan(self, docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
        """Add or replace ``secrets``, an array of findings: ``kind, start, end`` and an optional ``chars_per_token``.

        Offsets are zero-based code point positions, with ``end`` exclusive. Findings from ``SECRET_PATTERNS`` span the
        full match and may overlap. A ``random`` finding is added unless pattern matches already cover it. Findings are
        sorted by start, then by kind in ``SECRET_PATTERNS`` order with ``random`` last.

        All input rows and other columns are preserved, so duplicates get identical results and empty input produces
        empty output. Null or empty text has no findings. Text of any length is scanned in full, in linear time.
        """
        vocab_broadcast = broadcast(docs.sparkSession, Vocabulary(vocabulary.ranks))
        findings = apply_scalar_udf(
            lambda text: self.find(text, vocab_broadcast.value),
            _FINDINGS_SCHEMA,
            or_empty("row.text"),
        )
        return unpack_columns(
            pack_columns(docs).withColumn("found", findings), secrets=col("found")
        )

    def find(self, text: str, vocabulary: Vocabulary) -> list[Finding]:
        """Return the findings in a single text, sorted by start offset."""
        findings = [
            Finding(kind, *match.span())
            for kind, rule in SECRET_PATTERNS.items()
            for match in rule.pattern.finditer(text)
            if len(match[rule.group]) >= rule.min_chars
        ]
        masked_text = _mask_findings(text, findings, " ")
        findings += (
            hit
            for hit in self._random_strings(text, vocabulary)
            if masked_text[hit.start : hit.end].strip()
        )
        return sorted(findings, key=lambda finding: finding.start)

    def _random_strings(self, text: str, vocabulary: Vocabulary) -> Iterator[Finding]:
        for match in re.finditer(
            rf"([A-Za-z0-9+/_-]{{{self.min_chars},}})={{0,2}}", text
        ):
            candidate = match[1]
            if (
                not _is_allowlisted(candidate)
                and (ratio := token_efficiency(candidate, vocabulary))
                < self.chars_per_token
            ):
                yield Finding(RANDOM_KIND, *match.span(), ratio)


def token_efficiency(text: str, vocabulary: Vocabulary) -> float:
    """Return characters per token. All-caps text is lowercased first so it is not misclassified as random."""
    text = text.lower() if text.isupper() else text
    chunks = (
        text[start : start + _CHUNK_CHARS]
        for start in range(0, len(text), _CHUNK_CHARS)
    )
    return len(text) / sum(len(vocabulary.encode(chunk)) for chunk in chunks)


def redact_secrets(
    text: Column | str = "text", secrets: Column | str = "secrets", mask: str = "*"
) -> Column:
    """Replace every character covered by a finding with ``mask``. Null text stays null."""

    def redact(original: str | None, findings: list[dict] | None) -> str | None:
        return original and _mask_findings(
            original, [Finding(**finding) for finding in findings or []], mask
        )

    return apply_scalar_udf(redact, "string", text, secrets)


def _is_allowlisted(candidate: str) -> bool:
    """Return whether ``candidate`` is a checksum, an id, a readable identifier, or a path made up of these."""
    if _ALLOWLIST_REGEX.fullmatch(candidate):
        return True
    segments = (
        segment
        for segment in candidate.split("/")
        if not _ALLOWLIST_REGEX.fullmatch(segment)
    )
    return all(
        _is_word(word) for segment in segments for word in re.split(r"[-_+]", segment)
    )


def _is_word(word: str) -> bool:
    if _LETTERS_BETWEEN_DIGITS.search(word):
        return False
    pronounceable_chars = sum(
        len(part)
        for part in _CAMEL_CASE_PART.findall(word)
        if _PRONOUNCEABLE.fullmatch(part)
    )
    return pronounceable_chars >= _PRONOUNCEABLE_SHARE * len(word) or bool(
        _ABBREVIATION.fullmatch(word)
    )


def _mask_findings(text: str, findings: list[Finding], mask: str) -> str:
    parts, offset = [], 0
    for start, end in sorted((finding.start, finding.end) for finding in findings):
        parts += text[offset:start], mask * (end - max(start, offset))
        offset = max(offset, end)
    return "".join(parts) + text[offset:]
