"""Chat transcripts as training text, checked by reading them back.

    ### user
    Hello
    </turn>

Every turn is first written as it is and reparsed. Where the parser doesn't return
exactly the source turn, because its text holds a control string, the text is escaped:
a backslash is put before each control string and the backslashes in front of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "### ", "</turn>"
_CONTROL = f"({OPEN}|{CLOSE})"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"(\\*)" + _CONTROL, r"\\$1$2")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\(\\*)" + _CONTROL, r"$1$2")


def _write_role(role: Column) -> Column:
    """Keeps line ends and control strings out of the header line."""
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("#", "\\h"), ("<", "\\l")):
        role = F.replace(role, F.lit(plain), F.lit(written))
    return role


def _read_role(role: Column) -> Column:
    def part(x: Column) -> Column:
        for plain, written in (("\n", "\\n"), ("#", "\\h"), ("<", "\\l")):
            x = F.replace(x, F.lit(written), F.lit(plain))
        return x

    return F.array_join(F.transform(F.split(role, r"\\\\", -1), part), "\\")


def parse(formatted: Column) -> Column:
    """The turns of a formatted conversation: array of role and text.

    An unescaped `### ` opens a turn, its line is the role, and the text ends with the
    line before the first unescaped `</turn>`.
    """

    def turn(written: Column) -> Column:
        role = F.substring_index(written, "\n", 1)
        text = F.split(F.substring(written, F.length(role) + 2, F.length(written)), rf"(?<!\\){CLOSE}", 2)[0]
        return F.struct(_read_role(role).alias("role"), unescape(F.left(text, F.length(text) - 1)).alias("text"))

    parts = F.split(formatted, rf"(?<!\\){OPEN}", -1)
    return F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn)


def format_conversations(
    turns: DataFrame, learned_role: str = "assistant", id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: id, formatted text, and loss_spans (start and length of each text of `learned_role`).

    Turns go by turn number (null first), then role and text, so ties and repeated rows
    have one order. Null roles and texts are empty. Rows with a null id form one
    conversation. A conversation is one record, so its rows meet in one task. An
    empty table gives no rows; other columns are ignored.
    """
    rows = turns.select(
        F.col(id_col).alias("id"),
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    head = F.concat(F.lit(OPEN), _write_role(F.col("role")), F.lit("\n"))
    end = F.lit(f"\n{CLOSE}\n")
    source = F.array(F.struct("role", "text"))
    plain_returns = parse(F.concat(head, "text", end)) == source
    rows = rows.withColumn("written", F.when(plain_returns, F.col("text")).otherwise(escape(F.col("text"))))
    rows = rows.withColumn("head", head)
    before = Window.partitionBy("id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    length = F.length("head") + F.length("written") + len(f"\n{CLOSE}\n")
    rows = rows.withColumn("start", F.coalesce(F.sum(length).over(before), F.lit(0)))
    loss = F.struct((F.col("start") + F.length("head")).alias("start"), F.length("written").cast("long").alias("length"))
    rows = rows.select("id", "start", F.concat("head", "written", end).alias("formatted"), F.when(F.col("role") == learned_role, loss).alias("loss"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("start", "formatted", "loss"))).alias("all"))
    spans = F.filter(F.col("all.loss"), lambda s: s.isNotNull())
    return whole.select(F.col("id").alias(id_col), F.array_join("all.formatted", "").alias("formatted"), spans.alias("loss_spans"))


def round_trip(formatted: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """What formatted conversations give back: checksums and sizes of the parsed turns and of the text under the loss mask."""
    read = formatted.select(
        id_col,
        "formatted",
        parse(F.col("formatted")).alias("turns"),
        F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s["start"].cast("int") + 1, s["length"].cast("int")))), "").alias("loss"),
    )
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        id_col,
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
