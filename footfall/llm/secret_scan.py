"""Detect and redact credentials using only built-in Spark functions, without a shuffle.

Known formats are matched by regex. Others are detected by entropy: a window slides over each long
run of one character class, and windows with high Shannon entropy are merged into spans. An
allow-list excludes false positives, such as long words and UUIDs, from the entropy scan.
"""

from __future__ import annotations

import codecs
import math
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.llm.frames import sanitize_text

_RANGES_TYPE = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that captures a secret in ``group``, which must extend to the end of the match.

    Matches are leftmost and non-overlapping.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


@dataclass(frozen=True)
class CharacterClass:
    """Flags ``window`` consecutive ``alphabet`` characters with entropy >= ``min_bits``."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


# Password, token or key assignments; cloud access key ids; long hexadecimal strings.
RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
)

# Known false positives: words and word-based identifiers, numbers and dates, UUIDs, integrity
# hashes, placeholders, and sequential characters.
ALLOW_LIST = (
    r"^[A-Z_-]+$",
    r"^(?:[A-Z]?[a-z]{2,}+|[-_/]++[a-z]?[0-9]*+(?![a-z])|[-_/]++)++[0-9]{0,4}$",
    r"^[0-9_/+-]+$",
    r"^\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}$",
    r"^sha(?:1|256|384|512)-",
    r"(?i)example|placeholder|xxxxxx",
    r"(?i)abcdefgh|01234567",
)


@dataclass(frozen=True)
class Scanner:
    """A configurable secret scanner. ``allow_list`` suppresses entropy findings, not rule matches.

    By default, a rule's span covers only the secret value to be masked. With ``whole_matches`` it
    covers the full regex match, so an assignment's span also includes the key name.
    """

    rules: Sequence[SecretRule] = RULES
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST
    whole_matches: bool = False

    def spans(self, text: Column | str) -> Column:
        """Return the secrets in ``text`` as an array of ``kind``, ``start`` and exclusive ``end``.

        Positions are zero-based code point offsets. Spans are sorted by start, then by kind in
        configuration order, with rules first. Spans of different kinds may overlap.
        """
        kinds = F.lit([detector.kind for detector in (*self.rules, *self.classes)])

        def find_spans(sanitized: Column) -> Column:
            rule_spans = [
                _with_rank(_find_rule_spans(sanitized, rule, self.whole_matches), rank)
                for rank, rule in enumerate(self.rules)
            ]
            return F.concat(
                *rule_spans, *([self._by_entropy(sanitized)] if self.classes else [])
            )

        return F.transform(
            F.sort_array(_let(sanitize_text(text), find_spans)),
            lambda span: _named_struct(
                kind=F.get(kinds, span.rank), start=span.start, end=span.end
            ),
        )

    def _by_entropy(self, text: Column) -> Column:
        def scan_candidate(candidate: Column) -> Column:
            entropy_spans = [
                _with_rank(_find_entropy_spans(candidate, char_class), rank)
                for rank, char_class in enumerate(self.classes, len(self.rules))
            ]
            return F.concat(*entropy_spans)

        def should_scan(candidate: Column) -> Column:
            return ~candidate.rlike(
                "|".join(f"(?:{p})" for p in self.allow_list) or "(?!)"
            )

        run_pattern = _build_run_pattern(
            "".join(char_class.alphabet for char_class in self.classes),
            min(char_class.window for char_class in self.classes),
        )
        return F.flatten(
            F.transform(_find_matches(text, run_pattern, should_scan), scan_candidate)
        )


def scan_secrets(
    docs: DataFrame, scanner: Scanner = Scanner(), text: str = "text"
) -> DataFrame:
    """Add or replace ``secrets`` using ``Scanner.spans``. Null texts yield an empty array."""
    return docs.withColumn("secrets", scanner.spans(text))


def redact_secrets(
    docs: DataFrame,
    scanner: Scanner = Scanner(),
    text: str = "text",
    mask: str = "[REDACTED]",
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping or adjacent spans.

    Null texts and texts without secrets are left unchanged.
    """

    def redact(spans: Column) -> Column:
        gap_ends = F.array_append(spans.start, F.length(sanitize_text(text)))
        gap_starts = F.array_prepend(_prefix_scan(spans.end, F.greatest), 0)
        gaps = F.filter(
            F.zip_with(
                gap_starts,
                gap_ends,
                lambda start, end: _named_struct(start=start, end=end),
            ),
            lambda gap, i: (gap.start < gap.end) | (i == 0) | (i == F.size(spans)),
        )
        redacted = F.array_join(_substrings(sanitize_text(text), gaps), mask)
        return F.when(F.size(spans) > 0, redacted).otherwise(F.col(text))

    return docs.withColumn(text, _let(scanner.spans(text), redact))


def _find_rule_spans(text: Column, rule: SecretRule, whole_matches: bool) -> Column:
    def secret_length(match: Column) -> Column:
        return F.length(
            F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
        )

    def span_start(match: Column) -> Column:
        return match.start if whole_matches else match.end - secret_length(match.text)

    return F.transform(
        _find_matches(
            text, rule.pattern, lambda match: secret_length(match) >= rule.min_length
        ),
        lambda match: _named_struct(start=span_start(match), end=match.end),
    )


def _find_entropy_spans(candidate: Column, char_class: CharacterClass) -> Column:
    def scan_run(run: Column) -> Column:
        symbols = F.transform(
            F.split(run.text, ""),
            lambda char: F.position(char, F.lit(char_class.alphabet)) - 1,
        )
        start = candidate.start + run.start
        return _let(
            symbols, lambda symbols: _high_entropy_ranges(symbols, char_class, start)
        )

    runs = _find_matches(
        candidate.text, _build_run_pattern(char_class.alphabet, char_class.window)
    )
    return F.flatten(F.transform(runs, scan_run))


def _high_entropy_ranges(
    symbols: Column, char_class: CharacterClass, offset: Column
) -> Column:
    """Return the merged ranges of high-entropy windows over ``symbols``, shifted by ``offset``.

    A window of ``w`` symbols has entropy ``log2(w) - sum(c * log2(c)) / w`` over its counts ``c``.
    Each step updates two counts, and therefore two terms of the sum. The terms are fixed-point
    integers (scaled by 1e6), so rounding error does not accumulate over a long run.
    """
    width = char_class.window
    terms = [0] + [
        round(1e6 * count * math.log2(count)) for count in range(1, width + 1)
    ]
    term_deltas = F.lit([terms[count + 1] - terms[count] for count in range(width)])
    max_sum = round(1e6 * width * (math.log2(width) - char_class.min_bits))

    def slide_window(state: Column, incoming: Column) -> Column:
        outgoing = F.coalesce(F.get(symbols, state.seen - width), F.lit(-1))
        counts = F.transform(
            state.counts,
            lambda count, symbol: count
            + (symbol == incoming).cast("int")
            - (symbol == outgoing).cast("int"),
        )
        added = F.get(term_deltas, F.get(state.counts, incoming))
        removed = F.coalesce(
            F.get(term_deltas, F.get(state.counts, outgoing) - 1), F.lit(0)
        )
        total = state.total + F.when(incoming == outgoing, 0).otherwise(added - removed)

        seen = state.seen + 1
        is_high_entropy = (seen >= width) & (total <= max_sum)
        starts_new_range = is_high_entropy & (seen - width > state.last.end)
        return _named_struct(
            seen=seen,
            counts=counts,
            total=total,
            earlier=F.when(
                starts_new_range, F.array_append(state.earlier, state.last)
            ).otherwise(state.earlier),
            last=_named_struct(
                start=F.when(starts_new_range, seen - width).otherwise(
                    state.last.start
                ),
                end=F.when(is_high_entropy, seen).otherwise(state.last.end),
            ),
        )

    def finalize_ranges(state: Column) -> Column:
        return F.transform(
            F.filter(
                F.array_append(state.earlier, state.last), lambda span: span.end > 0
            ),
            lambda span: _named_struct(
                start=offset + span.start, end=offset + span.end
            ),
        )

    initial_state = _named_struct(
        seen=F.lit(0),
        counts=F.array_repeat(F.lit(0), len(char_class.alphabet)),
        total=F.lit(0).cast("long"),
        earlier=F.array().cast(_RANGES_TYPE),
        last=_named_struct(start=F.lit(-1), end=F.lit(-1)),
    )
    return F.aggregate(symbols, initial_state, slide_window, finalize_ranges)


def _find_matches(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: F.lit(True),
) -> Column:
    """Return ``text``, ``start`` and ``end`` for each regex match that satisfies ``predicate``.

    Spark does not return match offsets, so they are derived from cumulative match and gap lengths.
    """

    def add_offsets(match_texts: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(match_texts))
        lengths = F.zip_with(
            gaps, match_texts, lambda gap, match: F.length(gap) + F.length(match)
        )
        matches = F.zip_with(
            match_texts,
            _prefix_scan(lengths, lambda left, right: left + right),
            lambda match, end: _named_struct(
                text=match, start=end - F.length(match), end=end
            ),
        )
        filtered = F.filter(matches, lambda match: predicate(match.text))
        return F.when(F.exists(match_texts, predicate), filtered).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), add_offsets)


def _prefix_scan(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Return the running sum or max of non-negative ``values`` in ``log2(n)`` doubling passes."""

    def scan_step(totals: Column, power: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(
            totals,
            lambda total, i: merge(
                total, F.coalesce(F.get(totals, i - stride), F.lit(0))
            ),
        )

    def scan(values: Column) -> Column:
        powers = F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int"))
        return F.aggregate(powers, values, scan_step)

    return _let(values, scan)


def _substrings(text: Column, ranges: Column) -> Column:
    """Extract the given ranges of ``text``, using fixed-width UTF-32 for constant-time indexing."""

    def extract(encoded: Column, span: Column) -> Column:
        content = F.substring(encoded, 4 * span.start + 1, 4 * (span.end - span.start))
        # Decoding strips one leading byte order mark, so prepend one to preserve any in the text.
        return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), content), "UTF-32")

    return _let(
        F.encode(text, "UTF-32"),
        lambda encoded: F.transform(ranges, lambda span: extract(encoded, span)),
    )


def _build_run_pattern(alphabet: str, min_length: int) -> str:
    char_pattern = f"[{re.escape(''.join(sorted(set(alphabet))))}]"
    return f"{char_pattern}{{{min_length},}}"


def _with_rank(ranges: Column, rank: int) -> Column:
    return F.transform(
        ranges,
        lambda span: _named_struct(start=span.start, rank=F.lit(rank), end=span.end),
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]
