"""Test prefiltering history tables to the applicants being scored."""

from riskloom.features.matrix import get_applications, prefilter_histories
from riskloom.operators import joins
from riskloom.sources.schemas import HISTORY_TABLES
from riskloom.sources.tables import read_sources


def collect_applicant_ids(df):
    return [row.sk_id_curr for row in df.select("sk_id_curr").collect()]


def test_prefilter_keeps_exactly_the_rows_matching_applicant_ids(spark, odd):
    sources = read_sources(spark, odd, ["application_test", *HISTORY_TABLES])
    applicant_ids = set(collect_applicant_ids(get_applications(sources)))
    filtered_sources = prefilter_histories(sources)
    for name in set(HISTORY_TABLES) - {"bureau_balance"}:
        all_ids, filtered_ids = collect_applicant_ids(
            sources[name]
        ), collect_applicant_ids(filtered_sources[name])
        assert sorted(filtered_ids) == sorted(
            key for key in all_ids if key in applicant_ids
        )
        assert len(filtered_ids) < len(all_ids)


def test_prefilter_is_skipped_above_broadcast_threshold(spark, odd, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", 1)
    sources = read_sources(spark, odd, ["application_test", *HISTORY_TABLES])
    assert prefilter_histories(sources) is sources
