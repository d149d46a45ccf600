r"""Chat transcripts for training: one formatted text per conversation, with the parts that carry loss.

Turns are sorted, neighbouring turns of one role share a header, and every
step is a Spark SQL expression. A formatted conversation reads

    <|turn|>user<|says|>first text<|more|>second text<|end|>

for each run of turns by one role, every run on a line of its own. Inside roles
and texts a backslash is doubled and ``<|`` becomes ``<\|``, so no text can be
taken for a mark and the turns can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, SAYS, MORE, END = "<|turn|>", "<|says|>", "<|more|>", "<|end|>"
LEARNED_ROLE = "assistant"


def _escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def _unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def _merge(runs: Column, turn: Column) -> Column:
    """Add a turn to the last run of turns if its role is the same, else start a new run."""
    last = F.element_at(runs, -1)
    longer = F.struct(turn["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    fresh = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    same = (F.size(runs) > 0) & F.coalesce(F.try_element_at(runs, F.lit(-1))["role"] == turn["role"], F.lit(False))
    return F.when(same, F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(fresh)))


def _piece(text: Column | str, learned: Column | bool) -> Column:
    return F.struct((F.lit(text) if isinstance(text, str) else text).alias("text"),
                    (F.lit(learned) if isinstance(learned, bool) else learned).alias("learned"))


def _pieces(run: Column) -> Column:
    """A run's marks and escaped texts in order, each with whether it carries loss."""
    learned = run["role"] == LEARNED_ROLE
    texts = F.flatten(F.transform(run["texts"], lambda text, i: F.array(
        _piece(F.when(i == 0, SAYS).otherwise(MORE), False), _piece(_escape(text), learned))))
    return F.concat(F.array(_piece(F.concat(F.lit(TURN), _escape(run["role"])), False)), texts, F.array(_piece(END + "\n", False)))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row for each conv_id: ``formatted`` and ``loss_spans``, the (start, length) of every assistant text.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Starts
    count characters from 1. Null texts and roles are taken as empty. Turns of
    equal number are ordered by role and text, and repeated rows all stay; turns
    without a number come first. A null conv_id is a conversation of its own.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    runs = F.aggregate("turns", F.expr("cast(array() as array<struct<role:string,texts:array<string>>>)"), _merge)
    spans = F.aggregate(
        "pieces", F.expr("cast(struct(1, array()) as struct<at:int,spans:array<struct<start:int,length:int>>>)"),
        lambda done, piece: F.struct(
            (done["at"] + F.char_length(piece["text"])).alias("at"),
            F.when(piece["learned"], F.concat(done["spans"], F.array(F.struct(done["at"].alias("start"), F.char_length(piece["text"]).alias("length")))))
            .otherwise(done["spans"]).alias("spans")))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
            .select("conv_id", F.flatten(F.transform(runs, _pieces)).alias("pieces"))
            .select("conv_id", F.array_join("pieces.text", "").alias("formatted"), spans["spans"].alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) that a formatted conversation was made of."""
    def of(run: Column) -> Column:
        body = F.split_part(run, F.lit(SAYS), F.lit(2))
        return F.transform(_split(F.substring_index(body, END, 1), MORE), lambda text: F.struct(
            _unescape(F.split_part(run, F.lit(SAYS), F.lit(1))).alias("role"), _unescape(text).alias("text")))

    return F.flatten(F.transform(F.filter(_split(formatted, TURN), lambda _, i: i > 0), of))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text that carries loss, unescaped, in one string."""
    return F.array_join(F.transform(spans, lambda s: _unescape(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation, digests of the turns and of the text under loss as read back from the formatted text."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"), read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(told, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
