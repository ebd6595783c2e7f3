"""Personal data by patterns, and further identifiers by the contexts that known ones appear in.

Emails, addresses, card and phone numbers are found by their form. The word in front of
them is a candidate pattern. Patterns and the identifiers behind them form a graph on
which confidence spreads: a pattern is as good as the share of its occurrences that
lead to known identifiers, and an identifier becomes known behind a good pattern. Good
patterns then mark the token behind them, whatever its form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from romiflow.llm.skew import join_groups

# Forms of personal data. Repeats are possessive and runs start at their beginning, so
# that long runs of one character class are read once; matches are those of the plain forms
#   email [A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+
#   ip    [0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)
#   card  [0-9]([ -]?[0-9])+
#   phone \+[0-9][ ().0-9-]+[0-9]
FORMS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9]++(?:[ -][0-9]++)*+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A cheap look at what any valid match has; most texts lack it, and the form is then not searched for.
SIGNS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]", "card": r"[0-9](?:[ -]?[0-9]){15}", "phone": r"\+[0-9]"}
# A token with a digit or @: every known form has one, and most other identifiers.
TOKEN = r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+"
BRACKETS = ".,;:!?()[]{}<>\"'"

# A pattern precedes at least this many tokens with a digit or @.
MIN_COUNT = 5
MIN_CONFIDENCE, ROUNDS = 0.5, 3
CONTEXT = "context"

# Longer texts are searched in parts of about this many characters. No form contains a line break, a tab, or a letter
# and then a space, so a part may end there.
PART = 4000
PARTS = rf"(?s).{{{PART}}}.*?(?:[\t\n\r]|[A-Za-z](?= ))|.+"

SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<start:int,end:int,value:string,before:string>"


def _matches(text: Column, pattern: str) -> Column:
    """(before, match) for every match of a pattern, from left to right; the last has only `before`."""
    return F.arrays_zip(F.split(text, pattern, -1).alias("before"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))


def _luhn(digits: Column) -> Column:
    """Whether a string of digits passes the checksum of payment cards."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda d, k: F.when(k % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(each, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.length(F.ltrim(p, F.lit("0"))).between(0, 3) & (F.right(p, F.lit(3)).cast("int") <= 255))
    if kind == "card":
        return F.when(F.length(digits).between(16, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def known_forms(text: Column) -> Column:
    """Spans (characters, end exclusive) of all valid forms, by kind and then position."""

    def spans(kind: str, pattern: str) -> Column:
        def step(state: Column, x: Column) -> Column:
            start = state["at"] + F.length(x["before"])
            end = start + F.coalesce(F.length(x["match"]), F.lit(0))
            one = F.array(F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end")))
            hit = x["match"].isNotNull() & _valid(kind, x["match"])
            return F.struct(end.alias("at"), F.when(hit, F.concat(state["found"], one)).otherwise(state["found"]).alias("found"))

        none = F.array().cast(f"array<{SPAN}>")
        begin = F.struct(F.lit(0).alias("at"), none.alias("found"))
        sign = F.contains(text, F.lit(SIGNS[kind])) if kind == "email" else text.rlike(SIGNS[kind])
        return F.when(sign, F.aggregate(_matches(text, pattern), begin, step, lambda state: state["found"])).otherwise(none)

    return F.concat(*(spans(kind, pattern) for kind, pattern in FORMS.items()))


def mentions(text: Column) -> Column:
    """Tokens with a digit or @: span and value without brackets and stops around them, and the word before in lower case."""

    def step(state: Column, x: Column) -> Column:
        start = state["at"] + F.length(x["before"])
        end = start + F.coalesce(F.length(x["match"]), F.lit(0))
        bare = F.ltrim(x["match"], F.lit(BRACKETS))
        first = start + F.length(x["match"]) - F.length(bare)
        value = F.rtrim(bare, F.lit(BRACKETS))
        gap = F.rtrim(F.translate(x["before"], "\t\n\r", "   "))
        word = F.lower(F.when(gap == "", state["last"]).otherwise(F.substring_index(gap, " ", -1)))
        one = F.array(F.struct(first.alias("start"), (first + F.length(value)).alias("end"), value.alias("value"), word.alias("before")))
        found = F.when(x["match"].isNotNull(), F.concat(state["found"], one)).otherwise(state["found"])
        return F.struct(end.alias("at"), F.coalesce(x["match"], F.lit("")).alias("last"), found.alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("last"), F.array().cast(f"array<{MENTION}>").alias("found"))
    return F.aggregate(_matches(text, TOKEN), begin, step, lambda state: state["found"])


def behind(text: Column, words: list[str]) -> Column:
    """Spans of the tokens that follow one of `words`, without brackets and stops around them; they hold a letter or digit."""
    plain = F.translate(text, "\t\n\r\f\x0b", "     ")
    pieces = F.filter(F.transform(F.split(plain, " "), lambda w, k: F.struct(w.alias("word"), k.alias("at"))), lambda p: p["word"] != "")
    pairs = F.zip_with(pieces, F.slice(pieces, 2, F.greatest(F.size(pieces), F.lit(1))), lambda a, b: F.struct(F.lower(a["word"]).alias("before"), b["word"].alias("word"), b["at"].alias("at")))
    hits = F.filter(pairs, lambda p: p["before"].isin(words) & p["word"].rlike(r"[\p{L}\p{N}]"))

    def span(p: Column) -> Column:
        bare = F.ltrim(p["word"], F.lit(BRACKETS))
        first = F.length(F.call_function("substring_index", plain, F.lit(" "), p["at"])) + 1 + F.length(p["word"]) - F.length(bare)
        return F.struct(first.alias("start"), (first + F.length(F.rtrim(bare, F.lit(BRACKETS)))).alias("end"))

    return F.transform(hits, span)


def good_patterns(found: DataFrame, texts: DataFrame) -> list[str]:
    """Words that mostly precede identifiers, from the mentions of all texts.

    `found` has the columns value, before and known (inside a known form).
    """
    edges = found.where("before <> ''").groupBy("before", "value").agg(F.count("*").alias("n"), F.max("known").alias("known")).checkpoint()
    total = edges.count()
    seen = texts.select(F.explode(F.split(F.lower("text"), r"\s+")).alias("before")).groupBy("before").agg(F.count("*").alias("occurrences"))
    patterns = edges.groupBy("before").agg(F.sum("n").alias("followed"), F.count("*").alias("members")).where(F.col("followed") >= MIN_COUNT).join(seen, "before")
    # Even if all their tokens were identifiers, the others would stay below MIN_CONFIDENCE.
    patterns = patterns.where(F.col("followed") >= MIN_CONFIDENCE * (F.col("occurrences") + 1)).select("before", "occurrences", "members").checkpoint()
    edges = join_groups(edges, patterns, "before", "members", total).drop("members").checkpoint()
    known, members = F.max(F.col("known").cast("double")), F.count("*").alias("members")
    values, scores = edges.groupBy("value").agg(known.alias("belief"), members).checkpoint(), None
    for _ in range(ROUNDS):
        believed = join_groups(edges, values, "value", "members", total).drop("members")
        scores = believed.groupBy("before").agg((F.sum(F.col("n") * F.col("belief")) / (F.max("occurrences") + 1)).alias("confidence"), members).checkpoint()
        doubt = F.when(F.col("confidence") >= MIN_CONFIDENCE, F.greatest(1 - F.col("confidence"), F.lit(1e-6))).otherwise(1.0)
        spread = 1 - F.exp(F.sum(F.log(doubt)))
        scored = join_groups(edges, scores, "before", "members", total).drop("members")
        values = scored.groupBy("value").agg(F.greatest(known, spread).alias("belief"), members).checkpoint()
    return sorted(r["before"] for r in scores.where(F.col("confidence") >= MIN_CONFIDENCE).collect())


def _parts(text: Column) -> Column:
    """A text in parts: (at, lead, part), where `lead` is the last word of the part before, and `at` counts characters."""
    pieces = F.when(F.length(text) <= 2 * PART, F.array(text)).otherwise(F.regexp_extract_all(text, F.lit(PARTS), F.lit(0)))

    def step(state: Column, part: Column) -> Column:
        one = F.array(F.struct(state["at"].alias("at"), state["lead"].alias("lead"), part.alias("part")))
        lead = F.regexp_extract(F.right(part, F.lit(PART)), r"\S*\s*$", 0)
        return F.struct((state["at"] + F.length(part)).alias("at"), lead.alias("lead"), F.concat(state["found"], one).alias("found"))

    begin = F.struct(F.lit(0).alias("at"), F.lit("").alias("lead"), F.array().cast("array<struct<at:int,lead:string,part:string>>").alias("found"))
    return F.aggregate(pieces, begin, step, lambda state: state["found"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row: id and spans, an array of kind, start and end in characters.

    Kinds are those of FORMS, in that order, then `context` for identifiers found by a
    pattern that don't touch a known form. Long texts are searched part by part, so the work grows with
    their length. Null text is empty; repeated rows are returned each; an empty
    table gives no rows; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    parts = F.transform(_parts(F.col("text")), lambda p: F.struct(p["at"].alias("at"), p["lead"].alias("lead"), p["part"].alias("part"), known_forms(p["part"]).alias("base")))
    rows = texts.select("id", parts.alias("parts"))

    def touches(m: Column, p: Column) -> Column:
        before = F.length(p["lead"])  # mentions are placed in lead and part together
        return F.exists(p["base"], lambda s: (s["start"] + before < m["end"]) & (m["start"] < s["end"] + before))

    def noted(p: Column) -> Column:
        own = F.filter(mentions(F.concat(p["lead"], p["part"])), lambda m: m["start"] >= F.length(p["lead"]))
        return F.transform(own, lambda m: F.struct(m["value"].alias("value"), m["before"].alias("before"), touches(m, p).alias("known")))

    words = good_patterns(rows.select(F.inline(F.flatten(F.transform("parts", noted)))), texts)

    def marked(p: Column) -> Column:
        shift = p["at"] - F.length(p["lead"])
        new = F.filter(behind(F.concat(p["lead"], p["part"]), words), lambda m: (m["start"] >= F.length(p["lead"])) & ~touches(m, p))
        return F.transform(new, lambda m: F.struct(F.lit(CONTEXT).alias("kind"), (m["start"] + shift).alias("start"), (m["end"] + shift).alias("end")))

    def placed(p: Column) -> Column:
        return F.transform(p["base"], lambda s: F.struct(s["kind"].alias("kind"), (s["start"] + p["at"]).alias("start"), (s["end"] + p["at"]).alias("end")))

    found = F.flatten(F.transform("parts", placed))

    def of_kind(kind: str) -> Column:
        return F.filter(found, lambda s: s["kind"] == kind)

    by_kind = F.when(F.size("parts") == 1, F.col("parts")[0]["base"]).otherwise(F.concat(*map(of_kind, FORMS)))
    more = F.flatten(F.transform("parts", marked)) if words else F.array().cast(f"array<{SPAN}>")
    return rows.select(F.col("id").alias(id_col), F.concat(by_kind, more).alias("spans"))


def joined(spans: Column) -> Column:
    """Spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
