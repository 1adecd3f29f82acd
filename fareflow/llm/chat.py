"""Rebuild conversations from an event log and render them with a chat template.

Events carry a conversation, a sequence number, the turn they change and a kind:

- ``message`` and ``delta`` append text to the turn (a delta is a streamed piece);
- ``edit`` replaces the turn's text and drops all later turns;
- ``regenerate`` empties the turn, whose text then comes from later deltas, and drops all later
  turns.

An event therefore counts unless a later edit or regeneration touches its own or an earlier
turn. That is one running minimum over each conversation's events from last to first; the
surviving pieces are then joined by turn. Everything is built from SQL functions and one shuffle
by conversation.

Rendered turns read ``<|im_start|>role<|im_sep|>text<|im_end|>``. Control strings inside roles
and texts get a backslash after their first character, and backslashes are doubled, so a text
can never open or close a turn and reading the output back gives the text unchanged.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"

# Escaped inside texts: this template's marks and those of other common templates.
CONTROL_STRINGS = (START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]",
                   "<<SYS>>", "<</SYS>>")

LEARNED_ROLE = "assistant"


def escape(text):
    """Text in which no control string occurs; ``unescape`` reverses it."""
    out = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    for control in CONTROL_STRINGS:
        out = F.replace(out, F.lit(control), F.lit(control[0] + "\\" + control[1:]))
    return out


def unescape(text):
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def messages_as_events(conversations: DataFrame) -> DataFrame:
    """An event log of finished messages (conv_id, turn, role, text): one ``message`` each.

    Messages are numbered by turn, then role and text, so rows that share a turn number stay
    separate turns and rows without one come first.
    """
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    return conversations.select("conv_id", place.cast("long").alias("seq"),
                                place.cast("long").alias("turn"), F.lit("message").alias("kind"),
                                "role", "text")


def fold_events(events: DataFrame) -> DataFrame:
    """One row per turn that is left: ``conv_id``, ``turn``, ``role`` and ``text``.

    ``events`` has conv_id, seq, turn, kind, role and text; other columns are ignored. A null
    kind appends and a null text is empty. A turn's role is the last one that its events name,
    or empty. Events of equal sequence number apply by turn, role and text. Null conversation
    ids form one conversation. Repeated events apply repeatedly.
    """
    rewrites = F.col("kind").isin("edit", "regenerate")
    later = (Window.partitionBy("conv_id")
             .orderBy(*(F.col(c).desc() for c in ("seq", "turn", "role", "text")))
             .rowsBetween(Window.unboundedPreceding, -1))
    live = (events.select("conv_id", "seq", "turn", "kind", "role", "text")
            .withColumn("cut", F.min(F.when(rewrites, F.col("turn"))).over(later))
            .where("cut is null or turn is null or turn < cut"))
    text = F.when(F.col("kind") == "regenerate", "").otherwise(F.coalesce("text", F.lit("")))
    return (live.groupBy("conv_id", "turn")
            .agg(F.array_sort(F.collect_list(F.struct("seq", F.coalesce("role", F.lit(""))
                                                      .alias("role"), text.alias("text"))))
                 .alias("parts"), F.max_by("role", F.when(F.col("role").isNotNull(), F.col("seq")))
                 .alias("role"))
            .select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.array_join("parts.text", "").alias("text")))


def render(turns: DataFrame, learned_role: str = LEARNED_ROLE) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``loss_spans``.

    The spans (start, end in characters of ``formatted``) cover the texts of the learned role
    and nothing else, in order.
    """
    before = (Window.partitionBy("conv_id").orderBy("turn")
              .rowsBetween(Window.unboundedPreceding, -1))
    head = F.concat(F.lit(START), escape(F.col("role")), F.lit(SEPARATOR))
    pieces = (turns.select("conv_id", "turn", "role", head.alias("head"),
                           escape(F.col("text")).alias("body"))
              .withColumn("piece", F.concat("head", "body", F.lit(END)))
              .withColumn("start", F.coalesce(F.sum(F.length("piece")).over(before), F.lit(0))
                          + F.length("head"))
              .withColumn("end", F.col("start") + F.length("body")))
    spans = F.collect_list(F.when(F.col("role") == learned_role, F.struct("start", "end")))
    return (pieces.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct("turn", "piece"))).alias("pieces"),
                 F.array_sort(spans).alias("loss_spans"))
            .select("conv_id", F.array_join("pieces.piece", "").alias("formatted"), "loss_spans"))


def read_back(rendered: DataFrame) -> DataFrame:
    """``rendered`` with ``turns`` (role, text) and ``loss_texts`` parsed from ``formatted``."""
    turns = F.expr(f"""transform(
        slice(split(formatted, '\\\\Q{END}\\\\E'), 1, size(split(formatted, '\\\\Q{END}\\\\E')) - 1),
        p -> named_struct('role', substring_index(substring(p, {len(START) + 1}), '{SEPARATOR}', 1),
                          'text', substring_index(p, '{SEPARATOR}', -1)))""")
    return (rendered.withColumn("turns", turns)
            .withColumn("turns", F.transform("turns", lambda t: F.struct(
                unescape(t.role).alias("role"), unescape(t.text).alias("text"))))
            .withColumn("loss_texts", F.transform("loss_spans", lambda s: unescape(F.substring(
                F.col("formatted"), s.start.cast("int") + 1, (s.end - s.start).cast("int"))))))


def format_conversations(events: DataFrame) -> DataFrame:
    """Final messages of every conversation in the log, rendered with their loss spans."""
    return render(fold_events(events))


def formatted_digests(conversations: DataFrame) -> DataFrame:
    """Format finished conversations and summarise what the output reads back as."""
    return read_back(format_conversations(messages_as_events(conversations))).selectExpr(
        "conv_id", "cast(size(turns) as long) n_turns",
        "sha2(array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), ''), 256) "
        "turns_sha256",
        "cast(length(array_join(loss_texts, '')) as long) loss_chars",
        "sha2(array_join(loss_texts, ''), 256) loss_sha256",
        "cast(length(formatted) as long) formatted_chars")
