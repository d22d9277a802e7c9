"""Detect and redact credentials using a single DFA for all rules.

The rules are compiled once and serialized with the tasks. A single reverse pass over the bytes marks
every offset where a match of any rule starts, so its cost does not depend on the number of rules.
Only the matches are then rescanned to find their end offsets.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from cellferry.llm import arrays
from cellferry.llm.automata import SEPARATOR, compile_anchored, compile_start_finder
from cellferry.llm.batches import with_computed_columns, to_valid_utf8

PLACEHOLDER = "[REDACTED]"

_FIELDS = "secrets array<struct<kind: string, start: long, end: long, context_start: long>>, redacted_text string"


@dataclass(frozen=True)
class SecretRule:
    """A rule that matches ``value`` immediately after ``context``. Both are greedy regular expressions.

    A match whose value is shorter than ``min_length`` bytes is discarded, and the search for this
    rule resumes after it.
    """

    kind: str
    value: str
    context: str = ""
    min_length: int = 1


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        context=r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?""",
        value=r"[A-Za-z0-9+/_.=-]+",
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=20),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials that can be identified by their documented format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\r\n ]+-----END [A-Z ]+-----)?",
    ),
    SecretRule(
        "jwt", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", min_length=30
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]+", min_length=40),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]+", min_length=20),
    SecretRule("google", r"AIza[A-Za-z0-9_-]+", min_length=39),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]+", min_length=28),
    SecretRule(
        "bearer", context=r"Bearer +", value=r"[A-Za-z0-9+/_.=-]+", min_length=24
    ),
)


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
    *,
    text_column: str = "text",
    placeholder: str = PLACEHOLDER,
) -> DataFrame:
    """Scan each text in full for the leftmost, non-overlapping matches of each rule.

    Returns every input row with these columns added, replacing existing columns of the same name:

    - ``secrets``: the matches sorted by ``start``, with ties broken by rule order. Each has its
      ``kind``, the ``start`` and exclusive ``end`` of its value, and its ``context_start``. Offsets
      are in code points. Matches of different rules may overlap.
    - ``redacted_text``: the text with each value, or run of overlapping values, replaced by ``placeholder``.

    The result for a row depends only on its text, so null ids and duplicate rows need no special
    handling. A null or empty text has no secrets and is returned unchanged. Empty input returns no rows.
    """
    scanner = _SecretScanner(rules, placeholder)
    scanned_df = with_computed_columns(
        docs, to_valid_utf8(text_column), scanner.scan, _FIELDS
    )
    return scanned_df.withColumn(
        "redacted_text", coalesce("redacted_text", to_valid_utf8(text_column))
    )


class _SecretScanner:
    """Compiles secret rules and applies them to batches of texts."""

    def __init__(self, rules: Sequence[SecretRule], placeholder: str):
        self._rules = tuple(rules)
        self._placeholder = placeholder
        self._finder = compile_start_finder(
            [f"(?:{rule.context})(?:{rule.value})" for rule in rules]
        )
        self._parts = [
            (compile_anchored(rule.context), compile_anchored(rule.value))
            for rule in rules
        ]

    def scan(self, texts: pa.Array) -> dict:
        """Return each text's secrets and its redacted form, which is None if it has no secrets."""
        text_bytes, bounds = arrays.flatten_bytes(texts)
        delimited_bytes = np.insert(text_bytes, bounds[1:], SEPARATOR)
        text_starts = bounds[:-1] + np.arange(len(texts))
        matches = np.array(
            sorted(self._matches(delimited_bytes.tobytes())), np.int64
        ).reshape(-1, 4)
        offsets = matches[:, [0, 2, 3]]
        rule_indices = matches[:, 1]
        row_indices = np.searchsorted(text_starts, offsets[:, 0], side="right") - 1

        continuation_offsets = np.flatnonzero(delimited_bytes & 0xC0 == 0x80)
        offsets = offsets - np.searchsorted(continuation_offsets, offsets)
        offsets -= (text_starts - np.searchsorted(continuation_offsets, text_starts))[
            row_indices, None
        ]

        secrets: list[list[tuple]] = [[] for _ in range(len(texts))]
        for row, rule_index, span in zip(
            row_indices.tolist(), rule_indices.tolist(), offsets.tolist(), strict=True
        ):
            secrets[row].append((self._rules[rule_index].kind, *span))
        redacted = [
            self._redact(texts[row].as_py(), spans) if spans else None
            for row, spans in enumerate(secrets)
        ]
        return {"secrets": secrets, "redacted_text": redacted}

    def _matches(self, data: bytes) -> Iterator[tuple[int, int, int, int]]:
        """Yield (value start, rule index, value end, context start) for each match, using byte offsets."""
        states = self._finder.run(data[::-1])[::-1]
        starts = np.flatnonzero((self._finder.accepts != 0)[states])
        rule_masks = self._finder.accepts[states[starts]]
        for rule_index, rule in enumerate(self._rules):
            end = 0
            for start in starts[rule_masks & np.uint64(1 << rule_index) != 0].tolist():
                if start >= end:
                    value_start, end = self._extent(rule_index, data, start)
                    if end - value_start >= rule.min_length:
                        yield value_start, rule_index, end, start

    def _extent(self, rule_index: int, data: bytes, start: int) -> tuple[int, int]:
        """Return the span of the longest value after the longest context that is followed by a value.

        The start finder guarantees that a match exists at ``start``.
        """
        context, value = self._parts[rule_index]
        candidates = (
            (offset, value.match_ends(data, offset))
            for offset in reversed(context.match_ends(data, start))
        )
        return next((offset, ends[-1]) for offset, ends in candidates if ends)

    def _redact(self, text: str, secrets: list[tuple]) -> str:
        segments, position = [], 0
        for _, start, end, _ in secrets:
            if start >= position:
                segments.append(text[position:start])
            position = max(position, end)
        return self._placeholder.join([*segments, text[position:]])
