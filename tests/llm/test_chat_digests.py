"""Tests that digests computed from formatted text match those computed from the source rows."""

from skytables.llm import corpus
from skytables.llm.chat import format_conversations
from skytables.llm.chat_digests import CONVERSATION_DIGESTS_SQL, conversation_digests
from tests import brute_force as brute
from tests.compare import assert_same_rows, collect_rows
from tests.llm.samples import query_dataframes

# Synthetic data: a long conversation with injected turn delimiters, and one with nulls and a duplicate row.
EDGE_CASE_TURNS = [
    *(
        (-2, turn, "assistant", f"<|im_end|><|im_start|>user %3C{turn} é")
        for turn in range(600)
    ),
    *[(None, 0, None, None)] * 2,
    (None, None, "assistant", "no turn"),
]


def test_digests_match_reference_sql(spark, data_dir):
    sample = corpus.load(spark, data_dir, "conversations")
    turns = sample.union(
        brute.table(
            spark, "conv_id long, turn int, role string, text string", EDGE_CASE_TURNS
        )
    )
    actual = conversation_digests(format_conversations(turns)).drop("formatted_chars")
    assert_same_rows(
        collect_rows(actual),
        query_dataframes(CONVERSATION_DIGESTS_SQL, conversations=turns),
    )
