"""Jobs whose result SQL cannot state exactly: approximate counts, and the daily refresh
checked against a brute-force pandas version."""

import hashlib

import pandas as pd
from pyspark.sql import functions as F

from imprint.plans import catalog


def test_approximate_summary_within_five_percent(spark, odd_dir):
    exact = catalog.duplication_summary(spark, odd_dir).first().asDict()
    approx = catalog.approximate_duplication_summary(spark, odd_dir).first().asDict()
    assert approx["total_photos"] == exact["total_photos"]
    assert approx["duplicate_photos"] == exact["duplicate_photos"]
    for key, value in exact.items():
        assert abs(approx[key] - value) <= 0.05 * value, key


def test_approximate_monthly_users_within_five_percent(spark, odd_dir):
    ledger = spark.read.parquet(f"{odd_dir}/photo_ledger.parquet")
    month = F.when(F.col("MeasuredAt") == "null", None).otherwise(F.substring("MeasuredAt", 1, 7))
    exact = {r.month: r for r in ledger.groupBy(month.alias("month")).agg(
        F.count("*").alias("photos"), F.count_distinct("Userid").alias("users"),
        F.count_distinct("ThumbnailSHA256Hash").alias("images")).collect()}
    got = {r.month: r for r in catalog.approximate_monthly_users(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    within = []
    for m, r in got.items():
        assert r.photos == exact[m].photos
        within.append(abs(r.users - exact[m].users) <= 0.05 * exact[m].users)
        within.append(abs(r.images - exact[m].images) <= 0.05 * exact[m].images)
    # Each estimate is within 5% with at least 95% probability, so at least 95% of them are.
    assert sum(within) >= 0.95 * len(within)


def brute_force_refresh(folder: str) -> pd.DataFrame:
    """The daily run's new rows, computed directly with pandas."""
    feats = pd.read_parquet(f"{folder}/habitat_features.parquet")
    props = pd.DataFrame(list(feats["properties"]))
    props["landed_at"] = feats["landed_at"].values
    rid = "mosquitohabitatmapperMosquitoHabitatMapperId"
    latest = props.groupby(rid, dropna=False)["landed_at"].transform("max")
    cur = props[(props["landed_at"] == latest) & (props["mosquitohabitatmapperDataSource"] == "GLOBE Observer App")]
    ledger = pd.read_parquet(f"{folder}/photo_ledger.parquet")
    stored = set(ledger["PhotoUrl"])
    host = pd.read_parquet(f"{folder}/thumbnails.parquet").drop_duplicates("url")
    ok = {u: hashlib.sha256(c).hexdigest() for u, s, c in zip(host["url"], host["status"], host["content"]) if s == 200}
    rows = []
    for _, r in cur.iterrows():
        for ptype in ("LarvaFullBodyPhoto", "WaterSourcePhoto", "AbdomenCloseupPhoto"):
            lst = r[f"mosquitohabitatmapper{ptype}Urls"]
            if lst is None:
                continue
            for token in lst.split("; "):
                if any(s in token for s in ("null", "rejected", "pending approval")) or token in stored:
                    continue
                thumb = (token.rsplit("/", 1)[0] if "/" in token else token) + "/thumb.jpg"
                if thumb in ok:
                    rows.append((ok[thumb], thumb, token, ptype, r[rid],
                                 r["mosquitohabitatmapperUserid"] if r["mosquitohabitatmapperUserid"] is not None else "null"))
    return pd.DataFrame(rows, columns=["ThumbnailSHA256Hash", "ThumbnailUrl", "PhotoUrl", "PhotoType",
                                       "MosquitoHabitatMapperId", "Userid"])


def rows_of(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    return sorted(map(tuple, df[cols].astype(str).values.tolist()))


def test_ledger_refresh_matches_brute_force(spark, odd_dir):
    added = catalog.ledger_refresh(spark, odd_dir)
    cols = ["ThumbnailSHA256Hash", "ThumbnailUrl", "PhotoUrl", "PhotoType", "MosquitoHabitatMapperId", "Userid"]
    got = added.select(*cols).toPandas()
    want = brute_force_refresh(odd_dir)
    assert rows_of(got, cols) == rows_of(want, cols)
    meta = added.select("_batch_id", "_pos").toPandas()
    base = pd.read_parquet(f"{odd_dir}/photo_ledger.parquet")["_batch_id"].max()
    assert set(meta["_batch_id"]) == {base + 1}
    assert meta["_pos"].is_unique
    assert added.where(F.col("ThumbnailSHA256Hash").isNull()).count() == 0


def feature_frame(folder: str) -> pd.DataFrame:
    feats = pd.read_parquet(f"{folder}/habitat_features.parquet")
    props = pd.DataFrame(list(feats["properties"]))
    props.columns = [c.replace("mosquitohabitatmapper", "") for c in props.columns]
    props["landed_at"] = feats["landed_at"].values
    props["_whole"] = [repr((g, p)) for g, p in zip(feats["geometry"], feats["properties"])]
    return props


def ambiguous_ids(props: pd.DataFrame, at: str) -> set:
    """Records whose rows at their least or greatest landing differ: either version may be used."""
    out = set()
    for rid, g in props.groupby("MosquitoHabitatMapperId", dropna=False):
        edge = g[g["landed_at"] == g["landed_at"].agg(at)]
        if edge["_whole"].nunique() > 1:
            out.add(rid)
    return out


def test_current_observations_matches_brute_force(spark, odd_dir):
    props = feature_frame(odd_dir)
    skip = ambiguous_ids(props, "max")
    attrs = ["DataSource", "MeasuredAt", "Userid", "LarvaFullBodyPhotoUrls", "WaterSourcePhotoUrls",
             "AbdomenCloseupPhotoUrls", "Genus", "Comments"]
    want = []
    for rid, g in props.groupby("MosquitoHabitatMapperId", dropna=False):
        if rid in skip:
            continue
        top = g[g["landed_at"] == g["landed_at"].max()].iloc[0]
        want.append((rid, g["landed_at"].max().to_pydatetime().replace(tzinfo=None),
                     g["landed_at"].min().to_pydatetime().replace(tzinfo=None), g["landed_at"].nunique(),
                     *[top[a] for a in attrs]))
    got = [tuple(r) for r in catalog.current_observations(spark, odd_dir).collect() if r[0] not in skip]
    assert sorted(map(str, got)) == sorted(map(str, want))


def test_moderation_transitions_matches_brute_force(spark, odd_dir):
    props = feature_frame(odd_dir)
    skip = ambiguous_ids(props, "max") | ambiguous_ids(props, "min")

    def counts(lst):
        tokens = [] if lst is None else lst.split("; ")
        pending = sum(t == "pending approval" for t in tokens)
        rejected = sum(t == "rejected" for t in tokens)
        return pending, rejected, len(tokens) - pending - rejected

    want = []
    for rid, g in props.groupby("MosquitoHabitatMapperId", dropna=False):
        if rid in skip or g["landed_at"].nunique() < 2:
            continue
        first = g[g["landed_at"] == g["landed_at"].min()].iloc[0]
        last = g[g["landed_at"] == g["landed_at"].max()].iloc[0]
        for ptype in ("LarvaFullBodyPhoto", "WaterSourcePhoto", "AbdomenCloseupPhoto"):
            f, z = counts(first[ptype + "Urls"]), counts(last[ptype + "Urls"])
            if f != z:
                want.append((rid, ptype, f[0], z[0], f[1], z[1], f[2], z[2]))
    got = [tuple(r) for r in catalog.moderation_transitions(spark, odd_dir).collect() if r[0] not in skip]
    assert sorted(got) == sorted(want)
