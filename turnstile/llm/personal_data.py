"""Personal data in texts: fixed patterns, and identifiers found by their context.

E-mail and IP addresses, card and phone numbers follow fixed patterns. They are
the seeds from which further identifiers are learnt: the words that often stand
before seeds form lexical patterns, and Spark scores the graph of patterns and
the identifier-like words that they introduce. A pattern is trusted by the
share of its instances that are known, an instance by the patterns that lead to
it. Identifiers found in one round make further patterns trusted in the next,
until a round changes no score.
"""

from __future__ import annotations

import re
from collections import deque
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnstile.llm.tables import map_texts, stored, stored_with
from turnstile.sources.parquet import read_table

# In the order in which spans that start together are listed; the last is for learnt identifiers.
KINDS = ("email", "ip", "card", "phone", "identifier")

# Different seeds or trusted instances that a pattern must introduce, and the scores from which patterns and instances are trusted.
LEAST_SEEDS = 5
TRUSTED = 0.8
CONTEXT_WORDS = 2
# A longer context word is told from others by its digest.
LONG_WORD = 64

_LOCAL_PART = re.compile(r"[A-Za-z0-9._%+-]")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
# A run of digits is tried from its first digit only: later ones match where it does.
_IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# What a learnt identifier looks like: 6 to 64 characters with three digits at least, and none of these around it.
_IDENTIFIER_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_/+#-")
_IDENTIFIER_RUN = re.compile(r"[A-Za-z0-9_/+#-]*")
_IDENTIFIER = re.compile(r"(?=(?:[A-Za-z_/+#-]*[0-9]){3})[A-Za-z0-9][A-Za-z0-9_/+#-]{4,62}[A-Za-z0-9]")


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses from left to right, found from their @ so that long words cost no more than their length."""
    spans, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL_PART.match(text, start - 1):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            spans.append((start, free))
        at = text.find("@", free)
    return spans


def _passes_luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2]))
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def _count_digits(text: str) -> int:
    return len(_DIGIT.findall(text))


def fixed_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all e-mail, IP, card and phone matches that pass their checks, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        for m in _IP.finditer(text):
            if all(len(part.lstrip("0")) <= 3 and int(part) <= 255 for part in m[0].split(".")):
                found.append((m.start(), 1, m.end()))
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 10 <= _count_digits(m[0]) <= 15]
    return sorted(found)


class _Contexts:
    """The words before places of a text, which must be asked for from left to right.

    The part of a word that stands before the place is a word too.
    """

    def __init__(self, text: str):
        self._text = text
        self._words = (word.span() for word in re.finditer(r"\S+", text))
        self._next = next(self._words, None)
        self._before: deque[tuple[int, int]] = deque(maxlen=CONTEXT_WORDS)
        self._long, self._done, self._digest = -1, 0, None

    def _word(self, start: int, end: int) -> str:
        if end - start <= LONG_WORD:
            return self._text[start:end].lower()
        if start != self._long:
            self._long, self._done, self._digest = start, start, blake2b(digest_size=16)
        self._digest.update(self._text[self._done:end].lower().encode("utf-8", "replace"))
        self._done = end
        return f"#{self._digest.hexdigest()}"

    def __call__(self, place: int) -> str | None:
        """The last CONTEXT_WORDS words in lower case, if there are that many."""
        while self._next and self._next[0] < place:
            self._before.append(self._next)
            self._next = next(self._words, None)
        if len(self._before) < CONTEXT_WORDS:
            return None
        return " ".join(self._word(start, min(end, place)) for start, end in self._before)


def mentions(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """The seeds and all identifier-like words outside them, each with the words before it."""
    context = _Contexts(text)
    found = [{"start": s, "end": e, "surface": text[s:e], "context": context(s), "seed": True} for s, _, e in spans]
    context = _Contexts(text)
    taken, free = 0, 0
    for digit in _DIGIT.finditer(text):
        start = at = digit.start()
        if at < free:
            continue
        while start > free and text[start - 1] in _IDENTIFIER_CHARACTERS:
            start -= 1
        free = _IDENTIFIER_RUN.match(text, at).end()
        while taken < len(spans) and spans[taken][2] <= start:
            taken += 1
        if _IDENTIFIER.fullmatch(text, start, free) and not (taken < len(spans) and spans[taken][0] < free):
            found.append({"start": start, "end": free, "surface": text[start:free],
                          "context": context(start), "seed": False})
    return found


_SPAN = "struct<start:int,kind:int,end:int>"
_MENTION = "struct<start:int,end:int,surface:string,context:string,seed:boolean>"


def _scan(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_key (of id and text), its fixed spans and its mentions."""
    def scan(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans, around = [], []
        for value in batch.column(2):
            text = value.as_py() or ""
            found = fixed_spans(text)
            spans.append([{"start": s, "kind": k, "end": e} for s, k, e in found])
            around.append(mentions(text, found))
        span = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
        mention = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("surface", pa.string()),
                             ("context", pa.string()), ("seed", pa.bool_())])
        return pa.RecordBatch.from_arrays(
            [batch.column(0).cast(pa.int64()), batch.column(1), pa.array(spans, pa.list_(span)),
             pa.array(around, pa.list_(mention))], ["doc_id", "row_key", "spans", "mentions"])

    keyed = docs.select("doc_id", row_key().alias("row_key"), "text")
    return map_texts(keyed, ["doc_id", "row_key", "text"],
                     f"doc_id long, row_key long, spans array<{_SPAN}>, mentions array<{_MENTION}>", scan)


def row_key() -> Column:
    """Identifies a document row by its id and text, so that rows sharing an id keep their own spans."""
    return F.xxhash64("doc_id", "text")


def learnt_identifiers(found: DataFrame) -> DataFrame:
    """Surfaces that trusted patterns introduce, from mentions (surface, context, seed)."""
    graph = stored(found.filter("context IS NOT NULL").groupBy("context", "surface").agg(F.max("seed").alias("seed")),
                   "pattern-graph")
    # Patterns with fewer instances than that, known or not, can never be trusted.
    wide = graph.groupBy("context").agg(F.count("*").alias("instances")).filter(F.col("instances") >= LEAST_SEEDS)
    graph = stored(graph.join(wide.select("context"), "context", "left_semi"), "pattern-graph")
    scores = graph.groupBy("surface").agg(F.max("seed").cast("double").alias("score"))
    # Scores only rise from round to round; changes below a thousandth don't count.
    reached, before = None, -1
    while reached != before:
        patterns = (graph.join(scores, "surface").groupBy("context")
                    .agg(F.avg("score").alias("trust"), F.count_if(F.col("score") >= TRUSTED).alias("known"))
                    .filter((F.col("trust") >= TRUSTED) & (F.col("known") >= LEAST_SEEDS)).select("context", "trust"))
        # Patterns that are not trusted add nothing; ``least`` alone would pass over their NULL.
        doubt = F.sum(F.log1p(-F.least(F.coalesce("trust", F.lit(0.0)), F.lit(0.999))))
        scores, sums = stored_with(
            graph.join(patterns, "context", "left").groupBy("surface").agg(F.when(F.max("seed"), 1.0).otherwise(1 - F.exp(doubt)).alias("score")),
            "instance-scores", total=F.sum(F.floor(F.col("score") * 1000)))
        reached, before = sums["total"], reached
    seeds = graph.filter("seed").select("surface")
    return scores.filter(F.col("score") >= TRUSTED).join(seeds, "surface", "left_anti").select("surface")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, row_key, fixed (spans of the fixed patterns) and spans (with learnt identifiers).

    Spans are structs of start, kind (a place in ``KINDS``) and end, in code
    points with the end excluded, ordered by start and then kind. NULL and
    empty texts have none. Other columns than doc_id and text are ignored.
    """
    table = stored(_scan(docs), "personal-data")
    found = table.select("row_key", F.inline("mentions"))
    learnt = (found.filter("NOT seed").join(learnt_identifiers(found.drop("row_key")), "surface", "left_semi")
              .groupBy("row_key").agg(F.collect_set(F.struct(
                  "start", F.lit(len(KINDS) - 1).alias("kind"), "end")).alias("learnt")))
    return (table.join(learnt, "row_key", "left")
            .select("doc_id", "row_key", F.col("spans").alias("fixed"),
                    F.when(F.col("learnt").isNull(), F.col("spans"))
                    .otherwise(F.array_sort(F.concat("spans", "learnt"))).alias("spans")))


def _listed(spans: str) -> Column:
    """kind:start:end of each span, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in KINDS)
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', array({names})[s.kind], s.start, s.end)), ',')")


def span_report(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, the number of fixed spans of each kind, their digest, and all spans as text."""
    counts = [F.expr(f"size(filter(fixed, s -> s.kind = {k}))").cast("long").alias(f"n_{kind}")
              for k, kind in enumerate(KINDS[:-1])]
    return personal_data(docs).select("doc_id", *counts, F.sha2(_listed("fixed"), 256).alias("base_sha256"),
                                      _listed("spans").alias("spans"))


def masked(docs: DataFrame) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind, as in ``<email>``.

    All columns and rows stay. Overlapping spans become one mask, named by the first.
    """
    spans = personal_data(docs).filter(F.size("spans") > 0).select("row_key", "spans").dropDuplicates(["row_key"])

    @F.pandas_udf("string")
    def mask(texts, found):
        return texts.combine(found, _mask)

    # The row is kept whole, so that none of its columns can clash with those of the spans.
    joined = docs.select(F.struct("*").alias("row"), row_key().alias("row_key")).join(spans, "row_key", "left")
    text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(mask("row.text", "spans"))
    return joined.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def _mask(text: str | None, spans) -> str | None:
    if text is None or spans is None:
        return text
    parts, done = [], 0
    for span in spans:
        if span["start"] >= done:
            parts += [text[done:span["start"]], f"<{KINDS[span['kind']]}>"]
        done = max(done, span["end"])
    return "".join(parts) + text[done:]


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """:func:`span_report` of the whole ``documents`` table of ``base``."""
    return span_report(read_table(spark, base, "documents"))
