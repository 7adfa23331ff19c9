"""Find and redact secrets through an inverted index of trigrams.

Every rule is a regular expression. The text that it must contain gives a
Boolean trigram query: some alternative, of which all trigrams occur. An index
of the queries' trigrams (its postings are document ids) answers them by
intersection, and only the documents found are matched against the expression.
A rule whose expression fixes no three characters, such as a run of hex digits,
is matched against every text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MAX_TEXTS = 64
#: Matches of a text are worked through in blocks, since adding one to an array copies the array.
BLOCK_MATCHES = 256


@dataclass(frozen=True)
class SecretRule:
    """``group`` of a match must have ``min_length`` characters, or the match is dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


ASSIGN = SecretRule(
    "assign",
    r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    2,
    6,
)
ACCESS = SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20)
# A run of hex digits is matched whole, so the length can stand in the expression.
HEX = SecretRule("hex", r"[0-9a-f]{24,}")
BASE_RULES = (ASSIGN, ACCESS, HEX)
# Rules repeat characters, never groups, as Java's matcher recurses once for each repeated group.
#: Further credentials with a fixed form: private keys, web tokens, and keys of code hosts and chat services.
MORE_RULES = (
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of lower-case trigrams, one of which every match contains in full.

    An empty list means that the expression has no such trigrams.
    """
    runs: list[set[str]] = []
    current = {""}

    def close() -> None:
        nonlocal current
        runs.append(current)
        current = {""}

    for texts in _pieces(re._parser.parse(pattern)):
        if texts is None or len(current) * len(texts) > _MAX_TEXTS:
            close()
        if texts is not None:
            current = {a + b for a, b in product(current, texts)}
    close()
    queries = []
    for texts in runs:
        clauses = {frozenset(x[i : i + 3].lower() for i in range(len(x) - 2)) for x in texts}
        if all(clauses):
            # An alternative that asks for more than another adds nothing.
            queries.append(sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted))
    return max(queries, key=lambda q: min(map(len, q)), default=[])


def _pieces(parsed) -> list[set[str] | None]:
    """What stands in a row in a parsed expression: texts to choose from, or None for anything."""
    out: list[set[str] | None] = []
    for kind, value in parsed:
        name = str(kind)
        if name == "LITERAL":
            out.append({chr(value)})
        elif name == "IN" and len(value) <= 5 and all(str(k) == "LITERAL" for k, _ in value):
            out.append({chr(v) for _, v in value})
        elif name == "SUBPATTERN":
            out += _pieces(value[-1])
        elif name == "BRANCH":
            choices = [_joined(x) for x in value[1]]
            out.append(None if None in choices else set().union(*choices))
        elif name == "MAX_REPEAT" and value[:2] == (0, 1) and (texts := _joined(value[2])) is not None:
            out.append(texts | {""})
        elif name != "AT":
            out.append(None)
    return out


def _joined(parsed) -> set[str] | None:
    texts = {""}
    for piece in _pieces(parsed):
        if piece is None or len(texts) * len(piece) > _MAX_TEXTS:
            return None
        texts = {a + b for a, b in product(texts, piece)}
    return texts


def find_candidates(documents: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Which rules may match which document: ``(doc_id, kinds)``, by intersecting trigram postings."""
    clauses = [(r.kind, i, c) for r in rules for i, c in enumerate(trigram_query(r.pattern))]
    trigrams = sorted(set().union(*(c for *_, c in clauses)))
    # The lower-case text is bound once and then searched for each trigram.
    found = F.transform(
        F.array(F.lower("text")),
        lambda text: F.filter(F.array(*map(F.lit, trigrams)), lambda trigram: F.contains(text, trigram)),
    )
    postings = documents.select("doc_id", F.explode(found[0]).alias("trigram"))
    wanted = documents.sparkSession.createDataFrame(
        [(t, kind, i, len(c)) for kind, i, c in clauses for t in sorted(c)],
        "trigram string, kind string, clause int, size int",
    )
    met = (
        postings.distinct()
        .join(F.broadcast(wanted), "trigram")  # as large as the rules
        .groupBy("doc_id", "kind", "clause", "size")
        .count()
        .where("count = size")
    )
    return met.groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


_SPANS = "array<struct<start: int, rank: int, end: int, kind: string>>"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """Apply ``use`` to a value that is computed once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def _fold_blocks(items: Column, kind: str, fold: Callable[[Column, Column], Column]) -> Column:
    """Work through an array block by block: the place reached, ``at``, and what was made, ``found``.

    ``fold`` gets the place reached and a block, and returns both for it;
    ``kind`` is the type of its ``found``.
    """

    def cut(whole: Column) -> Column:
        last = F.greatest(F.size(whole) - 1, F.lit(0))
        numbers = F.sequence(F.lit(0), F.floor(last / BLOCK_MATCHES).cast("int"))
        return F.transform(numbers, lambda i: F.slice(whole, i * BLOCK_MATCHES + 1, F.lit(BLOCK_MATCHES)))

    def add(done: Column, block: Column) -> Column:
        return _once(
            fold(done["at"], block),
            lambda new: F.struct(new["at"].alias("at"), F.concat(done["parts"], F.array(new["found"])).alias("parts")),
        )

    begun = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{kind}>").alias("parts"))
    return F.aggregate(
        _once(items, cut), begun, add, lambda done: F.struct(done["at"].alias("at"), F.flatten(done["parts"]).alias("found"))
    )


def _spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """Spans of a rule's matches, as an array of (start, rank, end, kind) in code points.

    The text between matches, from splitting at them, gives each one's place.
    """
    pattern = F.lit(rule.pattern)
    whole = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), checked.alias("checked")
    )

    def step(done, x):
        at = done["at"] + F.length(x["gap"])
        end = at + F.length(x["whole"])
        span = F.struct(at.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        good = F.length(x["checked"]) >= rule.min_length
        found = F.when(good, F.concat(done["found"], F.array(span))).otherwise(done["found"])
        return F.struct(F.coalesce(end, at).alias("at"), found.alias("found"))

    def fold(at, block):
        return F.aggregate(block, F.struct(at.alias("at"), F.array().cast(_SPANS).alias("found")), step)

    found = _fold_blocks(steps, _SPANS, fold)["found"]
    return F.when(F.rlike(text, pattern), found).otherwise(F.array().cast(_SPANS))


def find_secrets(documents: DataFrame, rules: Sequence[SecretRule] = BASE_RULES + MORE_RULES) -> DataFrame:
    """Add ``secrets``: the spans of all matches, by start, then in the rules' order.

    A span has ``start``, ``end`` (exclusive, both in code points), ``kind``
    and ``rank`` (the rule's number). Matches of one rule don't overlap; those
    of different rules may. A null or empty text has none. Repeated ids and
    null ids are safe: the index only narrows what is matched.
    """
    indexed = [r for r in rules if trigram_query(r.pattern)]
    text = F.coalesce("text", F.lit(""))
    looked_up = documents
    if indexed:
        candidates = find_candidates(documents, indexed).withColumnsRenamed({"doc_id": "_id", "kinds": "_kinds"})
        looked_up = documents.join(candidates, F.expr("doc_id <=> _id"), "left").drop("_id")
    found = []
    for rank, rule in enumerate(rules):
        spans = _spans(text, rule, rank)
        if rule in indexed:
            maybe = F.coalesce(F.array_contains("_kinds", rule.kind), F.lit(False))
            spans = F.when(maybe, spans).otherwise(F.array().cast(_SPANS))
        found.append(spans)
    return looked_up.withColumn("secrets", F.array_sort(F.concat(*found))).drop("_kinds")


def describe_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(found: DataFrame, mask: str = "[secret]") -> DataFrame:
    """Put ``mask`` in place of every span in ``secrets`` and drop that column.

    Overlapping spans become one mask. Text outside spans stays as it is.
    """

    def fold(at, block):
        # Places are counted within the block's own text, so that a long text isn't searched from its start each time.
        end = F.greatest(at, F.array_max(F.transform(block, lambda s: s["end"])))

        def cut(part):
            def step(done, s):
                before = F.substring(part, done["at"] - at + 1, s["start"] - done["at"])
                pieces = F.when(s["start"] >= done["at"], F.array(F.concat(before, F.lit(mask)))).otherwise(F.array().cast("array<string>"))
                return F.struct(F.greatest(done["at"], s["end"]).alias("at"), F.concat(done["found"], pieces).alias("found"))

            return F.aggregate(block, F.struct(at.alias("at"), F.array().cast("array<string>").alias("found")), step)

        return _once(F.substring("text", at + 1, end - at), cut)

    def joined(done):
        return F.concat(F.array_join(done["found"], ""), F.substring("text", done["at"] + 1, F.length("text")))

    clean = F.when(F.size("secrets") > 0, _once(_fold_blocks(F.col("secrets"), "array<string>", fold), joined)).otherwise(F.col("text"))
    return found.withColumn("text", clean).drop("secrets")
