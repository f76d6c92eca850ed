import pytest

from newsieve.llm import jaccard, staging, substrings
from newsieve.session import unless_configured
from tests.llm.corpora import documents, sort_rows


@pytest.mark.parametrize(
    "operator", [jaccard.drop_near_duplicates, substrings.without_repeats]
)
@pytest.mark.parametrize(
    "bound, join", [(2, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_dedup_uses_broadcast_join_only_within_limit(
    spark, monkeypatch, capsys, operator, bound, join
):
    monkeypatch.setattr(staging, "MAX_BROADCAST_ENTRIES", bound)
    text = " ".join(map(str, range(30)))
    deduplicated_df = operator(
        documents(spark, [(1, text), (2, text), (3, "another text")])
    )
    with unless_configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df.explain()
        assert join in capsys.readouterr().out
        assert sort_rows(deduplicated_df.collect()) == [(1, text), (3, "another text")]
