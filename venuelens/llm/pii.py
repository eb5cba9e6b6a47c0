"""Finds personal data in texts: by exact patterns, and by the contexts in which such data are found.

Everything here uses built-in functions. Emails, IP addresses, card and phone
numbers that match their exact pattern are the seeds. The word before a seed and
the seed's shape form a lexical pattern, and for long numbers also that word and
how long they are, however they are grouped; patterns and the strings that occur in
them make a graph, on which scores go back and forth: a pattern is as good as its
strings, and a string as good as its best pattern. Strings that end up above the
threshold are personal data too, wherever they occur.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from venuelens.llm.tables import stored, unused_name

#: In order; equal starts are listed so. Quantifiers are possessive where nothing could be given back, and a match
#: can't begin inside what an earlier try has passed over, so long runs take linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Cheap to look for; a text without it has no match.
NEEDED = {"email": r"@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9](?:[\x20-]?[0-9]){13}", "phone": r"\+[0-9]"}
#: Numbers of 9 to 19 digits, also in groups, that don't go on before or after.
NUMBER = (
    r"(?=[(0-9])(?<![\p{L}0-9])(?<![0-9][\x20()-]{1,3})\(?[0-9](?:[\x20()-]{0,3}[0-9]){8,18}+"
    r"(?![\x20()-]{0,3}[0-9]|\p{L})"
)
#: What the contexts may add: such numbers, and words with a digit or an @ that hold none.
CANDIDATE = rf"{NUMBER}|(?<!\S)[^\s0-9@]*+(?=[0-9@])(?!\S*?{NUMBER})\S++"
#: The last word of a text, without the punctuation around it.
LAST_WORD = r"(?<![\p{L}0-9])([\p{L}0-9]++)[^\p{L}0-9]*+$"
PLACE = "start:int,end:int,first_byte:int,end_byte:int"
PLACE_FIELDS = ("start", "end", "first_byte", "end_byte")
MATCH = f"struct<{PLACE},gap:string,value:string>"
CANDIDATE_SPAN = f"struct<{PLACE},kind:string,value:string,before:string>"
CANDIDATES = f"array<{CANDIDATE_SPAN}>"
SPAN_FIELDS = (*PLACE_FIELDS, "kind", "value")
SPAN = f"array<struct<{PLACE},kind:string,value:string>>"
#: Elements that an aggregate gathers at a time.
GROUP = 256


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of ``value``, which is computed only once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def running(items: Column, start: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """What ``step`` gives for each item and for what it has made of the items before: a new state, and an element.

    ``kind`` is the elements' type. An aggregate copies its array for each element
    that it adds, so elements are gathered in groups, and time grows with the items.
    """
    elements = F.array().cast(f"array<{kind}>")

    def group(state: Column, some: Column) -> Column:
        def add(done: Column, item: Column) -> Column:
            after, element = step(done["state"], item)
            return F.struct(after.alias("state"), F.concat(done["found"], F.array(element)).alias("found"))

        return F.aggregate(some, F.struct(state.alias("state"), elements.alias("found")), add)

    def of(items: Column) -> Column:
        numbers = F.sequence(F.lit(0), F.floor(F.greatest(F.lit(0), F.size(items) - 1) / GROUP).cast("int"))
        groups = F.transform(numbers, lambda i: F.slice(items, i * GROUP + 1, GROUP))
        nothing = F.slice(F.array(F.struct(start.alias("state"), elements.alias("found"))), 1, 0)

        def add(done: Column, some: Column) -> Column:
            state = F.when(F.size(done) == 0, start).otherwise(F.element_at(done, -1)["state"])
            return F.concat(done, F.array(group(state, some)))

        return F.flatten(F.aggregate(groups, nothing, add)["found"])

    return _once(items, of)


def matches(text: Column, pattern: str) -> Column:
    """All matches in order: their place, value, and the text between them and the last one.

    Places are given in characters (start, end) and in bytes (first_byte, end_byte).
    """
    gaps, values = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    pairs = _once(values, lambda values: F.zip_with(F.slice(gaps, 1, F.size(values)), values, _pair))

    def place(end: Column, pair: Column) -> tuple[Column, Column]:
        start, first = end["characters"] + F.length(pair["gap"]), end["bytes"] + F.octet_length(pair["gap"])
        after = F.struct(
            (start + F.length(pair["value"])).alias("characters"), (first + F.octet_length(pair["value"])).alias("bytes")
        )
        return after, F.struct(start, after["characters"], first, after["bytes"], pair["gap"], pair["value"]).cast(MATCH)

    return running(pairs, F.struct(F.lit(0).alias("characters"), F.lit(0).alias("bytes")), place, MATCH)


def _pair(gap: Column, value: Column) -> Column:
    return F.struct(gap.alias("gap"), value.alias("value"))


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "phone":
        return F.length(digits).between(10, 15)
    if kind == "card":
        return F.length(digits).between(14, 19) & _passes_luhn(digits)
    return F.lit(True)


def _passes_luhn(digits: Column) -> Column:
    """Every second digit from the right counts double, less 9 above 9; the sum must end in 0."""

    def weighed(digit: Column, i: Column) -> Column:
        doubled = digit.cast("int") * 2
        return F.when(i % 2 == 0, digit.cast("int")).when(doubled > 9, doubled - 9).otherwise(doubled)

    weights = F.transform(F.split(F.reverse(F.substring(digits, 1, 19)), ""), weighed)
    return F.aggregate(weights, F.lit(0), lambda a, b: a + b) % 10 == 0


def _seeds(text: Column) -> Column:
    """What matches an exact pattern, and the word before it, by start, then in the order of ``PATTERNS``."""

    def of(kind: str) -> Column:
        good = F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"]))
        place = lambda m: [m[field] for field in PLACE_FIELDS]
        seeds = F.transform(good, lambda m: F.struct(*place(m), F.lit(kind), m["value"], _last_word(m["gap"])))
        return F.when(text.rlike(NEEDED[kind]), seeds.cast(CANDIDATES)).otherwise(F.array().cast(CANDIDATES))

    return in_order(F.concat(*map(of, PATTERNS)))


def in_order(spans: Column) -> Column:
    """``spans`` by start, then in the order of ``PATTERNS``."""
    rank = F.create_map(*[F.lit(x) for pair in zip(PATTERNS, range(len(PATTERNS))) for x in pair])
    keyed = F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]], s.alias("span")))
    return F.transform(F.sort_array(keyed), lambda s: s["span"])


def spans_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""

    def written(span: Column) -> Column:
        return F.concat_ws(":", span["kind"], span["start"].cast("string"), span["end"].cast("string"))

    return F.array_join(F.transform(spans, written), ",")


def _last_word(text: Column) -> Column:
    return F.lower(F.regexp_extract(text, LAST_WORD, 1))


def _candidates(text: Column, seeds: Column) -> Column:
    """Long numbers, and other words with a digit or an @, that don't overlap ``seeds``; their ``kind`` is null."""

    def described(match: Column) -> Column:
        def placed(value: Column) -> Column:
            skipped = F.left(match["value"], F.position(value, match["value"]) - 1)
            start, first = match["start"] + F.length(skipped), match["first_byte"] + F.octet_length(skipped)
            place = start, start + F.length(value), first, first + F.octet_length(value)
            return F.struct(*place, F.lit(None), value, _last_word(match["gap"]))

        return _once(F.regexp_extract(match["value"], r"^\([0-9() -]+$|[A-Za-z0-9@](?:.*[A-Za-z0-9@])?", 0), placed)

    found = F.transform(matches(text, CANDIDATE), described).cast(CANDIDATES)
    # In order of their starts, a candidate meets a seed that hasn't ended before it, and, from the end backwards, one
    # that starts before it ends. Those that do lose their value.
    keyed = F.transform(F.concat(seeds, found), lambda s: F.struct(s["start"], s["kind"].isNull(), s.alias("span")))
    ordered = F.transform(F.sort_array(keyed), lambda s: s["span"])

    def without(state: Column, span: Column, meets: Column, seen: Column) -> tuple[Column, Column]:
        fields = [span[f].alias(f) for f in (*PLACE_FIELDS, "kind")]
        value = F.when(span["kind"].isNotNull() | ~meets, span["value"])
        return F.when(span["kind"].isNotNull(), seen).otherwise(state), F.struct(*fields, value, span["before"]).cast(CANDIDATE_SPAN)

    def after(end: Column, span: Column) -> tuple[Column, Column]:
        return without(end, span, end > span["start"], F.greatest(end, span["end"]))

    def before(start: Column, span: Column) -> tuple[Column, Column]:
        return without(start, span, start < span["end"], F.least(start, span["start"]))

    forwards = running(ordered, F.lit(0), after, CANDIDATE_SPAN)
    both = running(F.reverse(forwards), F.lit(2**31 - 1), before, CANDIDATE_SPAN)
    return F.filter(both, lambda span: span["kind"].isNull() & span["value"].isNotNull())


def _patterns(before: Column, value: Column) -> Column:
    """The word before with the value's shape and, for long numbers, with their length as of phones or cards."""
    inner = F.regexp_extract(value, r"[A-Za-z0-9@].*", 0)
    shape = F.regexp_replace(F.regexp_replace(inner, "[0-9]", "9"), r"\p{L}+", "a")
    digits = F.length(F.regexp_replace(value, "[^0-9]", ""))
    long = F.when(digits.between(9, 13), "9 to 13 digits").when(digits.between(14, 19), "14 to 19 digits")
    long = F.when(value.rlike(r"^[+(]?[0-9][\x20()0-9-]*+$"), long)
    return F.array_compact(F.array(F.concat_ws(" ", before, shape), F.concat(before, F.lit(" "), long)))


def _learned_strings(edges: DataFrame, rounds: int, least_strings: int, least_score: float) -> DataFrame:
    """Strings (value, kind) that the graph of patterns and strings shows to be personal data, without the seeds.

    ``edges`` has value, pattern and the seeds' kind. A pattern's score is the mean
    of its strings' scores, counting one unknown string more than it has; patterns
    with fewer than ``least_strings`` known strings say nothing.
    """
    edges = stored(edges.groupBy("value", "pattern").agg(F.max("kind").alias("kind")))
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    seeds = edges.where("kind IS NOT NULL").groupBy("value", "kind").agg(F.lit(1.0).alias("score"))
    edges, scores = edges.select("value", "pattern"), seeds
    for _ in range(rounds):
        sums = edges.join(scores, "value").groupBy("pattern", "kind")
        sums = sums.agg(F.sum("score").alias("sum"), F.count("*").alias("strings"))
        good = sums.where(F.col("strings") >= least_strings).join(sizes, "pattern")
        good = good.withColumn("score", F.col("sum") / (F.col("size") + 1)).where(F.col("score") >= least_score)
        good = stored(good.select("pattern", "kind", "score"))
        reached = edges.join(good, "pattern").select("value", "kind", "score")
        scores = stored(seeds.union(reached).groupBy("value", "kind").agg(F.max("score").alias("score")))
    found = scores.join(seeds.select("value"), "value", "left_anti")
    best = found.groupBy("value").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"))
    return stored(best)


def find_personal_data(
    docs: DataFrame, rounds: int = 3, least_strings: int = 5, least_score: float = 0.9
) -> DataFrame:
    """Each document's ``base`` spans (exact patterns) and all its ``spans``, with the ``text_hash``.

    Spans have start, end (characters, end exclusive), the same in bytes, kind and
    value, and are in order. Learned spans never overlap base ones. Every row gives a row; a null
    text is an empty one, and columns other than doc_id and text are ignored.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    rows = rows.select("doc_id", "text", _seeds(F.col("text")).alias("seeds"))
    words = F.when(F.col("text").rlike("[0-9@]"), F.concat("seeds", _candidates(F.col("text"), F.col("seeds"))))
    words = F.filter(words, lambda word: word["before"] != "")
    base = F.transform("seeds", lambda s: F.struct(*[s[c].alias(c) for c in SPAN_FIELDS]))
    rows = rows.select("doc_id", F.xxhash64("text").alias("text_hash"), base.alias("base"), words.alias("words"))
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()))

    words = rows.select("row", F.inline("words"))
    edges = words.select("value", "kind", F.explode(_patterns(F.col("before"), F.col("value"))).alias("pattern"))
    learned = _learned_strings(edges, rounds, least_strings, least_score)
    more = words.where("kind IS NULL").drop("kind").join(learned, "value")
    more = more.groupBy("row").agg(F.collect_list(F.struct(*SPAN_FIELDS)).alias("more"))
    spans = F.when(F.col("more").isNull(), F.col("base")).otherwise(in_order(F.concat("base", F.col("more").cast(SPAN))))
    return rows.join(more, "row", "left").select("doc_id", "text_hash", "base", spans.alias("spans"))


def masked(text: Column, spans: Column) -> Column:
    """``text`` with every span, or run of overlapping ones, replaced by its kind in brackets."""

    def of(raw: Column) -> Column:
        def piece(end: Column, span: Column) -> tuple[Column, Column]:
            gap = F.substring(raw, end + 1, span["first_byte"] - end).cast("string")
            new = F.when(span["first_byte"] >= end, F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]")))
            return F.greatest(end, span["end_byte"]), F.coalesce(new, F.lit(""))

        end = F.coalesce(F.array_max(F.transform(spans, lambda span: span["end_byte"])), F.lit(0))
        rest = F.substring(raw, end + 1, F.octet_length(raw)).cast("string")
        return F.concat(F.array_join(running(spans, F.lit(0), piece, "string"), ""), rest)

    return _once(text.cast("binary"), of)


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and rows, personal data in ``text`` masked and n_chars counted anew.

    Documents without personal data stay as they are.
    """
    found = find_personal_data(docs).where(F.size("spans") > 0)
    found = found.groupBy("doc_id", "text_hash").agg(F.first("spans").alias("spans"))
    same = docs["doc_id"].eqNullSafe(found["doc_id"]) & (F.xxhash64(docs["text"]) == found["text_hash"])
    has_any = found["spans"].isNotNull()
    text = F.when(has_any, masked(docs["text"], found["spans"])).otherwise(docs["text"])
    columns = [text.alias("text") if c == "text" else docs[c] for c in docs.columns]
    if "n_chars" not in docs.columns:
        return docs.join(found, same, "left").select(*columns)
    flag = unused_name(docs, "is_masked")
    masked_docs = docs.join(found, same, "left").select(*columns, has_any.alias(flag))
    n_chars = F.when(F.col(flag), F.length("text")).otherwise(F.col("n_chars"))
    return masked_docs.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).drop(flag)
