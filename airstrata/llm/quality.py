"""Document quality filtering with a short-circuiting rule cascade.

A document is rejected at the first rule it fails, so rule order affects the cost but never which
documents are kept. Each rule is profiled on a sample, and the rules are then ordered greedily by
how many of the remaining documents they reject per second.
"""

from __future__ import annotations

import string
import time
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airstrata.llm.frames import unwrap_row, to_utf8_bytes, wrap_row
from airstrata.operators.batches import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_WHITE_SPACE = string.whitespace.encode()
_CONTINUATION_BYTES = bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"
_PUNCTUATION = string.punctuation.encode()
_NON_LETTERS = _PUNCTUATION + string.digits.encode()
# Common English insults.
_INSULTS = frozenset(
    b"""asshole bastard bitch clown cretin dimwit disgusting dumb dumbass fool idiot idiots imbecile jerk
    loser losers moron morons pathetic scum scumbag stupid trash worthless""".split()
)


class TextMetrics:
    """Metrics for a UTF-8 text, computed lazily on first access."""

    def __init__(self, data: bytes) -> None:
        self.data = data

    def count(self, byte_values: bytes) -> int:
        """Count the bytes of the text that are in ``byte_values``."""
        return len(self.data) - len(self.data.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        """The text split on ASCII whitespace."""
        return self.data.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """Number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count(_WHITE_SPACE + _CONTINUATION_BYTES)

    @cached_property
    def n_symbols(self) -> int:
        """Number of symbol characters typical of tables, markup and spam."""
        return self.count(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by a repeated word trigram."""
        trigrams = list(zip(self.words, self.words[1:], self.words[2:]))
        counts = Counter(trigrams)
        if len(counts) == len(trigrams):
            return 0
        starts = [
            start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
        ]
        return 3 + sum(
            min(next_start - start, 3) for start, next_start in zip(starts, starts[1:])
        )


Rule = Callable[[TextMetrics], bool]


def _is_mostly_uppercase(text: TextMetrics) -> bool:
    return text.count(string.ascii_uppercase.encode()) > text.word_chars / 2


def _is_abusive(text: TextMetrics) -> bool:
    """Check for at least two distinct insults and at least one insult per 1,000 words."""
    insults = list(
        filter(
            _INSULTS.__contains__,
            text.data.lower().translate(None, _PUNCTUATION).split(),
        )
    )
    return len(set(insults)) >= 2 and 1000 * len(insults) >= text.n_words


#: Each rule returns True if the text should be rejected.
RULES: Mapping[str, Rule] = {
    "too_short": lambda text: text.n_words < MIN_WORDS,
    "repeated_words": lambda text: 100 * text.n_repeat_words
    > MAX_REPEAT_PERCENT * text.n_words,
    "repeated_lines": lambda text: 2 * text.n_dup_lines > len(text.lines),
    "symbols": lambda text: 10 * text.n_symbols > text.n_words,
    "odd_word_length": lambda text: not 3 * text.n_words
    <= text.word_chars
    <= 12 * text.n_words,
    "few_letters": lambda text: 10 * text.count(_NON_LETTERS) > 3 * text.word_chars,
    "shouting": _is_mostly_uppercase,
    "abuse": _is_abusive,
}


@dataclass(frozen=True)
class RuleProfile:
    """Rule timings and rejection counts measured on a sample."""

    #: Runtime of each rule in seconds, measured in isolation.
    seconds: Mapping[str, float]
    #: Document count for each exact combination of failed rules.
    outcomes: Mapping[frozenset[str], int]

    def best_order(self) -> list[str]:
        """Order the rules greedily by rejections per second among documents that pass the earlier rules."""
        order, remaining = [], dict(self.outcomes)

        def score_rule(rule: str) -> tuple[float, float]:
            num_rejected = sum(
                count
                for failed_rules, count in remaining.items()
                if rule in failed_rules
            )
            return num_rejected / max(self.seconds[rule], 1e-9), -self.seconds[rule]

        while pending_rules := [rule for rule in self.seconds if rule not in order]:
            order.append(max(pending_rules, key=score_rule))
            remaining = {
                failed: count
                for failed, count in remaining.items()
                if order[-1] not in failed
            }
        return order


def profile_rules(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = 2_000
) -> RuleProfile:
    """Run and time every rule on a random sample of about ``sample_size`` documents."""

    def profile_partition(batches):
        outcomes = Counter()
        seconds = dict.fromkeys(rules, 0.0)
        for data in (data.as_py() for batch in batches for data in batch["data"]):
            failed_rules = []
            for name, rule in rules.items():
                start_time = time.perf_counter()
                failed_rules += [name] * bool(rule(TextMetrics(data)))
                seconds[name] += time.perf_counter() - start_time
            outcomes[tuple(failed_rules)] += 1
        stats = [(failed_rules, count, 0.0) for failed_rules, count in outcomes.items()]
        stats += [((name,), 0, elapsed) for name, elapsed in seconds.items()]
        stats_type = pa.struct(
            {
                "rules": pa.list_(pa.string()),
                "documents": pa.int64(),
                "seconds": pa.float64(),
            }
        )
        yield pa.RecordBatch.from_struct_array(pa.array(stats, stats_type))

    fraction = min(sample_size / max(documents.count(), 1), 1.0)
    sample_df = documents.select(to_utf8_bytes().alias("data")).sample(fraction, seed=0)
    stats_df = sample_df.mapInArrow(
        profile_partition, "rules ARRAY<STRING>, documents BIGINT, seconds DOUBLE"
    )
    totals = {
        frozenset(row[0]): row[1:] for row in stats_df.groupBy("rules").sum().collect()
    }
    return RuleProfile(
        seconds={name: totals.get(frozenset([name]), (0, 0.0))[1] for name in rules},
        outcomes={
            failed_rules: count for failed_rules, (count, _) in totals.items() if count
        },
    )


def apply_cascade(
    documents: DataFrame, rules: Mapping[str, Rule], measures: Sequence[str] = ()
) -> DataFrame:
    """Add ``rejected_by`` (the first failed rule, or null) and the :class:`TextMetrics` named in ``measures``."""
    result_type = pa.struct(
        {"rejected_by": pa.string(), **dict.fromkeys(measures, pa.int64())}
    )

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        results = []
        for text in (TextMetrics(data.as_py()) for data in texts):
            rejected_by = next(
                (name for name, rule in rules.items() if rule(text)), None
            )
            results.append(
                (rejected_by, *[getattr(text, measure) for measure in measures])
            )
        return pa.array(results, result_type)

    schema = ", ".join(
        ["rejected_by STRING", *[f"{measure} BIGINT" for measure in measures]]
    )
    # Mark the UDF nondeterministic so Spark does not inline it into a downstream filter and evaluate it twice.
    evaluated_df = wrap_row(
        documents,
        verdict=F.arrow_udf(evaluate_batch, schema).asNondeterministic()(
            to_utf8_bytes()
        ),
    )
    return unwrap_row(evaluated_df.select("row", "verdict.*"), *result_type.names)


def evaluate_quality(
    documents: DataFrame,
    rules: Mapping[str, Rule] = RULES,
    measures: Sequence[str] = (),
    sample_size: int = 2_000,
) -> DataFrame:
    """Order ``rules`` by profiling a sample, then apply them to the full ``text`` of every document.

    Adds ``kept`` to the output of :func:`apply_cascade`. If a document fails several rules, the one
    reported in ``rejected_by`` depends on the measured timings; all other output is deterministic.

    Rows are evaluated independently, including duplicates, and only ``text`` is read. Null text is treated as
    empty and therefore too short. Empty input gives empty output. Existing result columns are overwritten.
    """
    order = profile_rules(documents, rules, sample_size).best_order()
    evaluated_df = apply_cascade(
        documents, {name: rules[name] for name in order}, measures
    )
    return evaluated_df.withColumn("kept", F.col("rejected_by").isNull())


def drop_low_quality(
    documents: DataFrame, rules: Mapping[str, Rule] = RULES, sample_size: int = 2_000
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with the input columns unchanged."""
    return unwrap_row(
        evaluate_quality(
            wrap_row(documents, text=F.col("text")), rules, (), sample_size
        ).filter("kept")
    )
