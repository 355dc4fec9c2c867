"""Personal data in texts: fixed patterns, and terms that give protected entities away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.  Information theory adds terms: a word
that keeps occurring together with one protected value discloses it even where the value itself is missing.  For
every value that several independent documents share, the words of those documents are counted with and without it
over the whole corpus.  A word is disclosed if knowing it makes the value nearly certain, that is if the pointwise
mutual information comes within a set distance of its maximum.  Copies of one document count as one, however many there are:
documents are copies if least hashes of their four-word runs agree.  Only words inside a span already found are left out.

Found spans are replaced by the name of their kind, disclosed terms by a general placeholder.  Everything runs as
DataFrame expressions; a pattern is only tried on texts that hold a character it needs.

Defined cases: a null text counts as empty and has no spans; overlapping spans are replaced as one; repeated rows
are treated alike and count as copies; an empty table gives an empty result; other columns are passed through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from furrow.llm.components import connected_components
from furrow.llm.signals import WORD_GAP, joined_spans
from furrow.llm.tables import read_table, spare_name, stored, text_or_empty

KINDS = ("email", "ip", "card", "phone")
#: Each pattern begins at the start of a run or where the last match ended, and never backs off inside a run, so a
#: very long run costs one pass.  The matches are those of the plain patterns.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){12}", "phone": r"\+[0-9]"}

#: Least number of independent documents in which a term and a value meet.
MIN_DOCUMENTS = 3
#: Texts that share four fifths of their runs miss all bands less than once in a million, those that share a tenth meet
#: once in fifty.
BANDS, BAND_ROWS = 20, 3
#: Least probability of the value given the term.
DISCLOSURE = 0.8


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts twice, its cross sum taken; the total must end in 0."""
    places = F.transform(F.split(F.reverse(digits), ""), lambda d: F.coalesce(F.try_to_number(d, F.lit("9")), F.lit(0)).cast("int"))
    doubled = F.transform(places, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda p: F.lpad(F.ltrim(p, F.lit("0")), 3, "0") <= "255"
        )
    if kind == "card":
        return F.length(digits).between(13, 19) & _passes_luhn(digits)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _spans(kind: str, text: Column) -> Column:
    """Valid matches as structs of kind, start, end (code points, end exclusive) and value.

    The text between the matches gives their places.
    """
    gaps, matches = F.split(text, PATTERNS[kind]), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0))
    empty = F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")
    first = F.struct(F.lit(0).alias("at"), empty.alias("found"))

    def step(acc: Column, pair: Column) -> Column:
        start = acc["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(acc["found"], F.array(span)).alias("found"))

    pairs = F.arrays_zip(F.slice(gaps, F.lit(1), F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.aggregate(pairs, first, step, lambda acc: acc["found"])
    valid = F.filter(found, lambda s: _valid(kind, s["value"]))
    return F.when(text.rlike(NEEDED[kind]), valid).otherwise(empty)


def with_pattern_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The ``keep`` columns, ``text_`` and an array of spans for each kind."""
    body = docs.select(*keep, text_or_empty(text).alias("text_"))
    return body.select("*", *[_spans(kind, F.col("text_")).alias(f"{kind}_") for kind in KINDS])


def _word(raw: Column) -> Column:
    """A word as a term: lower case, without punctuation around it."""
    return F.lower(F.regexp_replace(raw, r"^[^\p{L}\p{N}]+|[^\p{L}\p{N}]+$", ""))


def _with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs``, hashes of all runs of four words; a shorter text is one run as a whole.

    The steps are columns of their own, used more than once, so that Spark computes each of them once a row.
    """
    docs = docs.withColumn("runs", F.transform(F.split("text_", WORD_GAP), lambda w: F.xxhash64(w)))
    for apart in (1, 2):  # runs of 2 and then 4 words
        docs = docs.withColumn("runs", joined_spans("runs", apart))
    return docs.withColumn("runs", F.when(F.size("runs") > 0, F.col("runs")).otherwise(F.array(F.xxhash64("text_"))))


def _terms_outside(text: str, spans: str) -> Column:
    """The distinct terms of a text but for words that lie inside a span."""
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        start, end = F.greatest(acc["at"], s["start"]), F.greatest(acc["at"], s["end"])
        before = F.substring(F.col(text), acc["at"] + 1, start - acc["at"])
        hidden = F.regexp_replace(F.substring(F.col(text), start + 1, end - start), r"[^\x20\x09-\x0D]", "_")
        return F.struct(end.alias("at"), F.concat(acc["parts"], F.array(before, hidden)).alias("parts"))

    def joined(acc: Column) -> Column:
        return F.concat(F.array_join(acc["parts"], ""), F.substring(F.col(text), acc["at"] + 1, F.length(text)))

    order = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))))
    covered = F.aggregate(order, first, step, joined)
    terms = F.zip_with(F.split(text, WORD_GAP), F.split(covered, WORD_GAP), lambda w, c: F.when(_word(c) != "", _word(w)))
    return F.array_distinct(F.filter(terms, lambda t: t.isNotNull()))


def _sources(runs: DataFrame) -> DataFrame:
    """(``doc``, ``source``): documents linked by equal bands of least hashes are copies of one source."""
    hashes = F.transform(F.sequence(F.lit(1), F.lit(BANDS * BAND_ROWS)), lambda k: F.array_min(F.transform("runs", lambda r: F.xxhash64(r, k))))
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.slice("least", b * BAND_ROWS + 1, F.lit(BAND_ROWS))))
    banded = stored(runs.select("doc", hashes.alias("least")).select("doc", F.explode(bands).alias("band")), "bands")
    first = banded.groupBy("band").agg(F.min("doc").alias("a"), F.count(F.lit(1)).alias("n")).where("n > 1")
    links = banded.join(first, "band").where("doc != a").select("a", F.col("doc").alias("b"))
    return connected_components(links).toDF("doc", "source")


def disclosing_terms(spotted: DataFrame) -> DataFrame:
    """The terms that disclose a protected value; ``spotted`` comes from ``with_pattern_spans``."""
    values = F.concat(*[F.col(f"{kind}_") for kind in KINDS])
    holders = spotted.select("text_", values.alias("spans")).where(F.size("spans") > 0)
    holders = stored(holders.withColumn("doc", F.monotonically_increasing_id()), "holders")
    named = holders.select("doc", F.explode(F.array_distinct(F.transform("spans", lambda s: s["value"]))).alias("value"))
    often = named.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_DOCUMENTS).select("value")
    named = stored(named.join(often, "value"), "shared-values")
    if named.isEmpty():
        return named.select(F.col("value").alias("term"))
    holders = _with_runs(holders.join(named.select("doc").distinct(), "doc", "left_semi"))
    sources = _sources(holders.select("doc", "runs"))
    known = holders.select("doc", F.array_min("runs").alias("origin"), _terms_outside("text_", "spans").alias("terms"))
    known = known.join(sources, "doc", "left").withColumn("source", F.coalesce("source", "doc"))
    met = stored(named.join(known, "doc"), "values-in-documents")
    shared = met.groupBy("value").agg(F.count_distinct("source").alias("n")).where(F.col("n") >= MIN_DOCUMENTS)
    met = met.join(shared.select("value"), "value").select("value", "source", "origin", F.explode("terms").alias("term"))
    together = met.groupBy("value", "term").agg(F.count_distinct("source").alias("sources"), F.count_distinct("origin").alias("origins"))
    together = stored(together.where(F.col("sources") >= MIN_DOCUMENTS), "terms-with-values")
    # How many origins hold each candidate, over the whole corpus.
    candidates = stored(together.select("term").distinct(), "candidates")
    words = F.array_distinct(F.transform(F.split("text_", WORD_GAP), _word))
    everywhere = _with_runs(spotted.select("text_")).select(F.array_min("runs").alias("origin"), words.alias("terms"))
    everywhere = everywhere.select("origin", F.explode("terms").alias("term")).join(candidates, "term")
    everywhere = everywhere.distinct().groupBy("term").agg(F.count(F.lit(1)).alias("everywhere"))
    certain = together.join(everywhere, "term").where(F.col("origins") >= DISCLOSURE * F.col("everywhere"))
    return stored(certain.select("term").distinct(), "disclosing-terms")


def with_spans(docs: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns of ``with_pattern_spans`` and ``term_``, the spans of disclosing terms."""
    spotted = with_pattern_spans(docs, keep, text)
    terms = disclosing_terms(spotted)
    none = F.array().cast("array<struct<kind: string, start: int, end: int, value: string>>")
    if terms.isEmpty():
        return spotted.withColumn("term_", none)
    row = spare_name(spotted, "row_id_")
    numbered = stored(spotted.withColumn(row, F.monotonically_increasing_id()), "spotted")
    raw = F.regexp_extract_all("text_", F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    gaps = F.split("text_", r"[^\x20\x09-\x0D]+")
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
    pieces = numbered.select(row, raw.alias("raw"), gaps.alias("gaps"))
    words = pieces.select(row, F.posexplode("raw").alias("place", "value")).withColumn("term", _word(F.col("value")))
    hits = words.join(terms, "term").select(row, "place").distinct()
    places = hits.groupBy(row).agg(F.sort_array(F.collect_list("place")).alias("places"))
    located = pieces.join(places, row)

    def span(place: Column) -> Column:
        before = F.length(F.array_join(F.slice("raw", F.lit(1), place), "")) + F.length(F.array_join(F.slice("gaps", F.lit(1), place + 1), ""))
        value = F.element_at("raw", place + 1)
        return F.struct(F.lit("term").alias("kind"), before.alias("start"), (before + F.length(value)).alias("end"), value.alias("value"))

    found = located.select(row, F.transform("places", span).alias("term_"))
    return numbered.join(found, row, "left").withColumn("term_", F.coalesce("term_", none)).drop(row)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def private_spans(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Counts and places of the personal data of every document."""
    base = F.concat(*[F.col(f"{kind}_") for kind in KINDS])
    return with_spans(docs, [key], text).select(
        key,
        *[F.size(f"{kind}_").cast("long").alias(f"n_{kind}") for kind in KINDS],
        F.sha2(_listed(base), 256).alias("base_sha256"),
        _listed(F.concat(base, "term_")).alias("spans"),
    )


def sanitised(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with every span of personal data replaced by its kind in angle brackets."""
    held = spare_name(docs, "row_")
    found = with_spans(docs.select(F.struct("*").alias(held), text), [held], text)
    order = F.array_sort(F.transform(F.concat(*[F.col(f"{k}_") for k in (*KINDS, "term")]), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    first = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(acc: Column, s: Column) -> Column:
        part = F.concat(F.substring(F.col("text_"), acc["at"] + 1, s["start"] - acc["at"]), F.lit("<"), s["kind"], F.lit(">"))
        replaced = F.struct(s["end"].alias("at"), F.concat(acc["parts"], F.array(part)).alias("parts"))
        merged = F.struct(F.greatest(acc["at"], s["end"]).alias("at"), acc["parts"].alias("parts"))
        return F.when(s["start"] >= acc["at"], replaced).otherwise(merged)

    def end(acc: Column) -> Column:
        rest = F.substring(F.col("text_"), acc["at"] + 1, F.length("text_"))
        return F.concat(F.array_join(acc["parts"], ""), rest)

    clean = F.when(F.size("spans_") > 0, F.aggregate("spans_", first, step, end)).otherwise(F.col(f"{held}.{text}"))
    rows = found.withColumn("spans_", order).withColumn("clean_", clean)
    return rows.select(*[F.col("clean_").alias(c) if c == text else F.col(f"{held}.`{c}`").alias(c) for c in docs.columns])


def document_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the documents table."""
    return private_spans(read_table(spark, folder, "documents"))
