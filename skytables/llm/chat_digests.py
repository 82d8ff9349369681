"""Compute digests of formatted conversations to audit a training set against its source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytables.llm.chat import ChatTemplate, extract_loss_text


def conversation_digests(
    parts: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the output of :func:`~skytables.llm.chat.format_conversations` and aggregate it per ``conv_id``.

    ``turns_sha256`` hashes all ``n_turns`` turns, each serialized as its role, a newline, its text and a newline.
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text of the loss spans, and ``formatted_chars`` is the
    length of the output. Rows with a null ``conv_id`` form one conversation, and empty input gives no rows.

    Parts are parsed before the shuffle. SHA-256 digests of parts cannot be combined, so the final hashing
    step, and only that step, requires a conversation's text to fit in one row.
    """
    parsed = parts.withColumn("turns", template.parse(F.col("formatted")))
    turn_texts = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    digest_inputs = parsed.withColumns(
        {
            "listed": F.array_join(turn_texts, ""),
            "loss": extract_loss_text(
                F.col("formatted"), F.col("loss_spans"), template
            ),
        }
    )
    return digest_inputs.groupBy("conv_id").agg(
        F.sum(F.size("turns")).alias("n_turns"),
        _digest_in_order("listed").alias("turns_sha256"),
        F.sum(F.length("loss")).alias("loss_chars"),
        _digest_in_order("loss").alias("loss_sha256"),
        F.sum(F.length("formatted")).alias("formatted_chars"),
    )


def _digest_in_order(column: str) -> Column:
    sorted_parts = F.sort_array(
        F.collect_list(F.struct(F.col("part").isNull(), "part", column))
    )
    return F.sha2(F.array_join(sorted_parts[column], ""), 256)


CONVERSATION_DIGESTS_SQL = """
WITH turns AS (SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text FROM conversations),
joined AS (SELECT conv_id, count(*) AS n_turns,
                  string_agg(role || chr(10) || text || chr(10), '' ORDER BY turn NULLS LAST, role, text) AS listed,
                  string_agg(if(role = 'assistant', text, ''), '' ORDER BY turn NULLS LAST, role, text) AS loss
           FROM turns GROUP BY conv_id)
SELECT conv_id, n_turns, sha256(listed) AS turns_sha256, length(loss) AS loss_chars, sha256(loss) AS loss_sha256
FROM joined"""
