"""Quality rules for documents, kept as a ledger of failure bits.

Every rule is evaluated once per document. The ledger holds the measurements and
one bit per failed rule, so a policy is only a mask over those bits: trying
another set of rules, or asking what each rule alone removes, reads the ledger
and never the texts again. All of it is built-in Spark functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: White space that parts words: the blank and the ASCII control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
#: Words of a window that counts as repeated when the text holds it twice.
WINDOW = 8

#: Rules in the order of their bits. A later version appends rules and never
#: renumbers them, so that old ledgers stay readable.
RULES: dict[str, str] = {
    "few_words": "n_words < 20",
    "repeated_windows": "100 * n_repeat_words > 30 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "exclamations": "10 * n_exclamations > 2 * n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "word_length": "word_chars > 15 * n_words",
}
BASE_RULES = ("few_words", "repeated_windows")

MEASURES = (
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations", "n_lines",
)


@dataclass(frozen=True)
class Policy:
    """A named version of which rules a document must pass."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return rule_mask(self.rules)


def rule_mask(rules: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    numbers = {name: number for number, name in enumerate(RULES)}
    return sum(1 << numbers[name] for name in set(rules))


STANDARD_POLICY = Policy("standard-1", tuple(RULES))


def _joined(hashes: str, gap: int) -> Column:
    """Hash of each entry with the one ``gap`` places on; entries without one go."""
    n = F.greatest(F.size(hashes) - gap, F.lit(0))
    return F.zip_with(F.slice(hashes, F.lit(1), n), F.slice(hashes, F.lit(1 + gap), n), lambda a, b: F.xxhash64(a, b))


def _repeated_words(windows: Column) -> Column:
    """Words covered by windows that occur twice or more, from the hash of each window."""
    numbered = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def starts(ordered: Column) -> Column:
        pairs = F.zip_with(
            F.slice(ordered, F.lit(1), F.size(ordered) - 1),
            F.slice(ordered, F.lit(2), F.size(ordered) - 1),
            lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])),
        )
        return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))))

    def covered(at: Column) -> Column:
        steps = F.zip_with(
            F.slice(at, F.lit(1), F.size(at) - 1),
            F.slice(at, F.lit(2), F.size(at) - 1),
            lambda a, b: F.least(b - a, F.lit(WINDOW)),
        )
        return F.aggregate(steps, F.lit(WINDOW), lambda total, step: total + step)

    # One-element arrays bind an intermediate result so that it is computed once.
    bound = F.transform(F.transform(F.array(numbered), starts), covered)
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), bound[0]).otherwise(0)


def measure(docs: DataFrame, carried: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Word, line and symbol measurements of every whole text.

    A null text has no words and no lines. One row per input row, repeats
    included, with the ``carried`` column; other input columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    words = F.array_remove(F.split("text", BLANKS), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    hashes = F.transform("words", lambda word: F.xxhash64(word))
    return (
        docs.select(F.col(carried).alias("carried"), F.col(text_column).alias("text"))
        .withColumn("text", text)
        .select("carried", "text", words.alias("words"), lines.alias("lines"))
        .select(
            "carried",
            F.size("words").cast("long").alias("n_words"),
            F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
            F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
            F.regexp_count("text", F.lit("!")).cast("long").alias("n_exclamations"),
            F.size("lines").cast("long").alias("n_lines"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            hashes.alias("hashes"),
        )
        # Hashes of 2, 4 and then 8 words in a row.
        .withColumn("windows", _joined("hashes", 1))
        .withColumn("windows", _joined("windows", 2))
        .withColumn("windows", _joined("windows", 4))
        .withColumn("n_repeat_words", _repeated_words(F.col("windows")).cast("long"))
        .select(F.col("carried").alias(carried), *MEASURES)
    )


def ledger(measured: DataFrame) -> DataFrame:
    """Add ``failures``: bit k is set if the rule with number k fails."""
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def fails(rules: tuple[str, ...]) -> Column:
    """Whether a ledger row fails any of the named rules."""
    return F.col("failures").bitwiseAND(F.lit(rule_mask(rules))) != 0


def judge(docs: DataFrame, policy: Policy = STANDARD_POLICY, carried: str = "doc_id") -> DataFrame:
    """The ledger of ``docs`` with ``base_failed`` and the policy's verdict ``kept``.

    ``base_failed`` tells whether a rule that every policy holds fails; such a
    document is never kept.
    """
    return (
        ledger(measure(docs, carried))
        .withColumn("base_failed", fails(BASE_RULES))
        .withColumn("kept", ~fails(BASE_RULES + policy.rules))
    )


def keep_good(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows of ``docs``, with all their columns, that the policy keeps."""
    judged = judge(docs.select(F.struct("*").alias("row"), "text"), policy, carried="row")
    # The row number keeps Spark from moving the filter below the measurements,
    # which would compute them anew for every place the verdict uses them.
    numbered = judged.withColumn("number", F.monotonically_increasing_id())
    return numbered.filter(F.col("kept") & (F.col("number") >= 0)).select("row.*")


def ablation(judged: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """What each rule of a policy removes, alone and in all.

    One row per rule: documents that fail it, and documents that fail no other
    rule of the policy, which dropping the rule would bring back. The documents
    are first counted by their failure bits, of which there are few.
    """
    patterns = judged.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("failures")).agg(
        F.count("*").alias("n")
    )
    rules = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.lit(rule_mask((name,))).cast("long").alias("bit")) for name in policy.rules
    ]))
    return (
        patterns.select("failures", "n", rules.alias("r"))
        .groupBy(F.lit(policy.version).alias("policy"), F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("failures").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("failures") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("failing_only_this"),
        )
    )
