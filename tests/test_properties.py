"""Laws of the duplicate operators on small generated ledgers."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from imprint.operators import duplicates
from imprint.operators.summary import duplication_history, duplication_summary
from imprint.sources.tables import ledger_schema

TYPES = ["LarvaFullBodyPhoto", "WaterSourcePhoto", "AbdomenCloseupPhoto"]

row = st.tuples(
    st.sampled_from(["h1", "h2", "h3", "h4", "h5"]),      # hash
    st.sampled_from(["1", "2", "3", "10"]),               # record id
    st.sampled_from(["u1", "u2", "null"]),                # user
    st.sampled_from(TYPES),                               # photo type
    st.integers(0, 3),                                    # batch
    st.sampled_from(["2024-01-01T00:00:00", "2023-05-05T00:00:00", "null"]),
)


def build(spark, rows):
    names = ledger_schema().fieldNames()
    out = []
    for pos, (h, rid, user, ptype, batch, measured) in enumerate(rows):
        r = dict.fromkeys(names, "null")
        r.update(ThumbnailSHA256Hash=h, MosquitoHabitatMapperId=rid, Userid=user, PhotoType=ptype,
                 MeasuredAt=measured, PhotoUrl=f"u{pos}", _batch_id=batch, _pos=pos)
        out.append(tuple(r[n] for n in names))
    return spark.createDataFrame(out, ledger_schema())


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(row, min_size=0, max_size=25))
def test_duplicate_and_unique_rows_split_the_ledger(spark, rows):
    ledger = build(spark, rows)
    dup = duplicates.duplicate_photo_rows(ledger).drop("copies")
    uniq = duplicates.unique_photo_rows(ledger)
    assert dup.count() + uniq.count() == ledger.count()
    assert dup.unionByName(uniq).exceptAll(ledger).count() == 0
    s = duplication_summary(ledger).first()
    assert s.total_photos - s.duplicate_photos == s.total_hashes - s.duplicate_hashes == uniq.count()
    assert duplicates.keep_first_instance(ledger).count() == s.total_hashes


@SETTINGS
@given(st.lists(row, min_size=1, max_size=25))
def test_history_ends_at_summary_and_repartitioning_changes_nothing(spark, rows):
    ledger = build(spark, rows)
    s = tuple(duplication_summary(ledger).first())
    assert tuple(duplication_summary(ledger.repartition(5)).first()) == s
    last = duplication_history(ledger).orderBy("_batch_id").collect()[-1]
    assert tuple(last)[1:] == s
    flags = duplicates.observation_duplicate_flags(ledger).collect()
    assert all(f.removed == (f.within_observation or f.across_observations) for f in flags)


url_list = st.one_of(st.none(), st.lists(st.integers(0, 30), min_size=1, max_size=4))
