"""Test the join strategy used by the rule-based recommendations."""

from postflow.operators import shortlists
from postflow.plans.recommendations import personal_profile_recommendations
from postflow.workspace import staged
from tests.comparing import assert_matches_sql_definition


def test_personal_recommendations_avoid_broadcast_joins(
    spark, awkward_dir, small_keys_are_hot, monkeypatch, capsys
):
    def explain_and_stage(df):
        df.explain()
        return staged(df)

    monkeypatch.setattr(shortlists, "staged", explain_and_stage)
    result_df = explain_and_stage(personal_profile_recommendations(spark, awkward_dir))
    plans = capsys.readouterr().out
    assert plans.count("Join") > 0
    assert plans.count("BroadcastExchange") == 0
    assert_matches_sql_definition(
        result_df, "personal_profile_recommendations", awkward_dir
    )
