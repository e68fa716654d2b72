"""Chat formatting of records in different layouts, chosen by a fingerprint of their fields.

A record is a variant value.  Its nested field paths, without the types of the
values, are hashed; the hash selects a declarative mapping from the record's
fields to turns of a role and a text.  Turns are written with a template whose
marks can't occur in texts: control strings inside them are escaped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"

# Field paths of each layout, as Spark writes a variant's schema without value types,
# and its turns: either pairs of a role and a text, where $ starts a path, or a list
# with the names of its role and text fields.
LAYOUTS: dict[str, list[tuple[str, str]] | tuple[str, str, str]] = {
    "OBJECT<role, text>": [("$.role", "$.text")],
    "OBJECT<content, role>": [("$.role", "$.content")],
    "OBJECT<completion, prompt>": [("user", "$.prompt"), ("assistant", "$.completion")],
    "OBJECT<prompt, response>": [("user", "$.prompt"), ("assistant", "$.response")],
    "OBJECT<answer, question>": [("user", "$.question"), ("assistant", "$.answer")],
    "OBJECT<instruction, output>": [("user", "$.instruction"), ("assistant", "$.output")],
    "OBJECT<input, instruction, output>": [("system", "$.instruction"), ("user", "$.input"), ("assistant", "$.output")],
    "OBJECT<messages: ARRAY<OBJECT<content, role>>>": ("$.messages", "role", "content"),
    "OBJECT<conversations: ARRAY<OBJECT<from, value>>>": ("$.conversations", "from", "value"),
}
# Other names of roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

# The first character of control strings of common chat templates.
CONTROL = r"<(?=\||/?s>|unk>|pad>|bos>|eos>|start_of_turn>|end_of_turn>|</?SYS>>)|\[(?=/?INST\])"


def escape(text: Column) -> Column:
    """The text with a backslash inside each control string, and each backslash doubled."""
    return F.regexp_replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), CONTROL, r"$0\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def field_paths(record: Column) -> Column:
    """The nested field names of a variant, sorted, without the types of their values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!OBJECT|ARRAY)[A-Z]+(\([0-9, ]*\))?(?=[,>])", "")


def _turns(record: Column, mapping: list[tuple[str, str]] | tuple[str, str, str]) -> Column:
    def turn(role: Column, text: Column) -> Column:
        known = F.create_map(*(F.lit(x) for pair in ROLES.items() for x in pair))
        role = F.coalesce(role, F.lit(""))
        return F.struct(F.coalesce(known[role], role).alias("role"), F.coalesce(text, F.lit("")).alias("text"))

    def value(path: str) -> Column:
        return F.try_variant_get(record, path, "string") if path.startswith("$") else F.lit(path)

    if isinstance(mapping, list):
        return F.array(*(turn(value(role), value(text)) for role, text in mapping))
    path, role, text = mapping
    listed = F.try_variant_get(record, path, f"array<struct<`{role}` string, `{text}` string>>")
    return F.transform(listed, lambda x: turn(x[role], x[text]))


def canonical_turns(record: Column) -> Column:
    """The turns of a record, as an array of (role, text); null if its layout is unknown."""
    fingerprint = F.xxhash64(field_paths(record))
    chosen = F.lit(None)
    for paths, mapping in LAYOUTS.items():
        chosen = F.when(fingerprint == F.xxhash64(F.lit(paths)), _turns(record, mapping)).otherwise(chosen)
    return chosen


def format_chats(records: DataFrame, id_column: str, record_column: str, order_column: str | None = None) -> DataFrame:
    """(id, n_turns, formatted, loss_runs, n_unknown) for each id of ``records``.

    Records of one id are joined in the order of ``order_column``, nulls first
    and ties by content; repeated records are all kept.  Null roles and texts
    are empty.  Records of an unknown layout are counted and left out.
    ``loss_runs`` covers ``formatted`` with runs (chars, learn): the texts of
    the assistant are to be learned, marks and all other text are not.
    """
    order = F.col(order_column) if order_column else F.lit(0)
    rows = records.select(F.col(id_column).alias("id"), order.alias("place"), canonical_turns(F.col(record_column)).alias("turns"))
    listed = F.sort_array(F.collect_list(F.when(F.col("turns").isNotNull(), F.struct("place", "turns"))))
    chats = rows.groupBy("id").agg(listed.alias("found"), F.count_if(F.col("turns").isNull()).alias("n_unknown"))
    chats = chats.withColumn("turns", F.flatten(F.transform("found", lambda x: x["turns"])))
    written = F.transform(
        "turns",
        lambda t: F.struct(
            F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)).alias("head"),
            escape(t["text"]).alias("text"),
            (t["role"] == "assistant").alias("learn"),
        ),
    )
    chats = chats.select("id", "n_unknown", F.size("turns").cast("long").alias("n_turns"), written.alias("written"))

    def run(text: Column, learn: Column) -> Column:
        return F.struct(F.length(text).alias("chars"), learn.alias("learn"))

    tail = F.lit(END + "\n")
    runs = F.flatten(F.transform("written", lambda w: F.array(run(w["head"], F.lit(False)), run(w["text"], w["learn"]), run(tail, F.lit(False)))))
    whole = F.array_join(F.transform("written", lambda w: F.concat(w["head"], w["text"], tail)), "")
    return chats.select(F.col("id").alias(id_column), "n_turns", whole.alias("formatted"), runs.alias("loss_runs"), "n_unknown")


def read_chat(formatted: Column) -> Column:
    """The turns of a formatted chat, as an array of (role, text)."""
    parts = F.split(formatted, TURN.replace("|", r"\|"))
    return F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p: F.struct(
            unescape(F.substring_index(p, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(p, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def learned_texts(formatted: Column, loss_runs: Column) -> Column:
    """The texts under the loss mask, in order."""
    parts = F.split(formatted, TURN.replace("|", r"\|"))
    # Each turn has three runs: its head, its text and its end.
    texts = F.transform(
        F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0))),
        lambda p, k: F.when(
            loss_runs[3 * k + 1]["learn"],
            unescape(F.substring(p, loss_runs[3 * k]["chars"] - len(TURN) + 1, loss_runs[3 * k + 1]["chars"])),
        ),
    )
    return F.filter(texts, lambda t: t.isNotNull())
