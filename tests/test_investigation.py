"""Campaigns, anomaly scores, calibration and explanations against brute force and worked examples."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarewatch.operators import anomaly, calibration, campaigns
from rarewatch.operators.components import connected_components
from rarewatch.plans import bill_scoring, investigation, score_monitoring
from rarewatch.plans.schema import BILL_CATEGORIES, BILL_FEATURES, BILL_KEYS, BILL_LABEL, BILL_NUMERIC, V_COLS
from rarewatch.sources.tables import load_table
from tests.oracle import assert_same

SQL_DIR = Path(investigation.__file__).parent


def test_components_of_a_chain_a_star_and_a_loop(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(200, 200), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert found == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 130)}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_campaigns_match_their_sql(spark, data_root, scale):
    assert_same(investigation.fraud_campaigns(spark, f"{data_root}/{scale}"), f"{data_root}/{scale}",
                (SQL_DIR / "fraud_campaigns.sql").read_text())


def test_campaigns_follow_cards_and_merchants_within_the_hour(spark):
    rows = [(1, 1, 1, 0.0, 1.0), (2, 1, 2, 90_000.0, 2.0), (3, 2, 2, 93_600.0, None), (3, 2, 2, 93_600.0, None),
            (4, 3, 2, 97_201.0, 8.0), (5, 4, 9, None, 1.0), (6, 5, 3, 3599.0, float("nan")), (7, 6, 3, 7199.0, 1.0),
            (8, 7, 4, 3599.0, 1.0), (9, 8, 4, 7199.5, 1.0)]
    df = spark.createDataFrame(rows, "txn_id long, card_id long, merchant_id long, at double, Amount double")
    got = {r[0]: tuple(r)[1:] for r in campaigns.campaigns(df).collect()}
    assert got == {1: (3, 2, 2, 0.0, 93_600.0, 3.0), 4: (1, 1, 1, 97_201.0, 97_201.0, 8.0),
                   6: (2, 2, 1, 3599.0, 7199.0, 1.0), 8: (1, 1, 1, 3599.0, 3599.0, 1.0),
                   9: (1, 1, 1, 7199.5, 7199.5, 1.0)}
    assert campaigns.campaigns(df.limit(0)).count() == 0


def test_a_busy_merchant_makes_campaigns_like_brute_force(spark):
    rng = np.random.default_rng(3)
    at = rng.integers(0, 2_000_000, 600).astype(float).tolist()
    df = spark.createDataFrame([(i, 10_000 + i, 1, t, 1.0) for i, t in enumerate(at)],
                               "txn_id long, card_id long, merchant_id long, at double, Amount double")
    times = np.sort(at)
    want = np.split(times, np.flatnonzero(np.diff(times) > 3600) + 1)
    got = campaigns.campaigns(df).select("first_at", "n_frauds").collect()
    assert sorted(map(tuple, got)) == [(g[0], len(g)) for g in want]


def test_anomaly_scores_equal_brute_force(spark, sf01):
    cols = [*V_COLS, "Amount"]
    normal = (load_table(spark, sf01, "card_txn_train").where("Class = 0").dropDuplicates(["txn_id"])
              .select(*cols).toPandas().dropna().to_numpy())
    inverse = np.linalg.inv(np.cov(normal.T))
    far = lambda x: np.sqrt(np.einsum("ij,jk,ik->i", x - normal.mean(0), inverse, x - normal.mean(0)))
    feed = load_table(spark, sf01, "txn_feed")
    rows = feed.select("txn_id", "arrival_ts", *cols).toPandas()
    got = investigation.feed_anomaly_scores(spark, sf01).toPandas()
    assert len(got) == len(rows)
    key = ["txn_id", "arrival_ts"]
    both = rows.sort_values(key).reset_index(drop=True), got.sort_values(key).reset_index(drop=True)
    want, limits = far(both[0][cols].to_numpy()), far(normal)
    known = ~np.isnan(want)
    assert (both[1]["distance"].notna() == known).all() and (both[1]["rarity"].notna() == known).all()
    assert np.allclose(both[1]["distance"][known], want[known])
    rarity = (limits[None, :] >= want[known][:, None]).mean(axis=1)
    assert np.allclose(both[1]["rarity"][known], rarity, atol=1.5 / len(limits))


def test_anomaly_units_ties_and_missing_directions(spark):
    normal = spark.createDataFrame([(0.0, 0.0), (2.0, 0.0), (0.0, 2.0), (2.0, 2.0)], "a double, b double")
    rows = spark.createDataFrame([(1, 1.0, 1.0), (2, 2.0, 0.0), (3, 9.0, 9.0), (4, None, 1.0), (5, float("nan"), 1.0)],
                                 "id int, a double, b double")
    read = lambda n, r: {x["id"]: x["rarity"] for x in anomaly.anomaly_scores(r, n, ["a", "b"], ["id"]).collect()}
    want = {1: 1.0, 2: 1.0, 3: 0.0, 4: None, 5: None}
    assert read(normal, rows) == want
    smaller = lambda df: df.withColumn("a", F.col("a") / 1024)
    assert read(smaller(normal), smaller(rows)) == want
    assert set(read(normal.withColumn("b", F.col("a") * 3), rows).values()) == {None}
    assert set(read(normal.limit(0), rows).values()) == {None}


def isotonic(n, frauds):
    """The fit at every score: the largest, over starts before it, of the smallest mean up to an end after it."""
    n, frauds = np.cumsum([0, *n]), np.cumsum([0, *frauds])
    k = len(n) - 1
    mean = np.array([[(frauds[b + 1] - frauds[a]) / (n[b + 1] - n[a]) if b >= a else np.inf for b in range(k)]
                     for a in range(k)])
    least = np.minimum.accumulate(mean[:, ::-1], axis=1)[:, ::-1]
    return [max(least[:i + 1, i]) for i in range(k)]


def test_calibration_equals_brute_force(spark, sf01):
    got = score_monitoring.calibrate_bill_scores(spark, sf01).toPandas()
    assert len(got) == len(got.drop_duplicates(["model_version", "probabilidade"]))
    for _, rows in got.groupby("model_version"):
        rows = rows.sort_values("probabilidade")
        assert rows["calibrated"].is_monotonic_increasing
        assert np.isclose((rows["n"] * rows["calibrated"]).sum(), rows["n_fraud"].sum())
        few = rows.iloc[:300] if len(rows) > 300 else rows
        if len(few) == len(rows):
            assert np.allclose(few["calibrated"], isotonic(few["n"], few["n_fraud"]))


def test_calibration_of_the_worked_example_and_of_random_scores(spark):
    df = spark.createDataFrame([("a", 0.1, 0), ("a", 0.2, 1), ("a", 0.3, 0), ("a", 0.4, 1), ("b", 0.5, 1)],
                               "m string, s double, y int")
    got = {(r["m"], r["s"]): r["calibrated"] for r in calibration.calibrate(df, "m", "s", "y").collect()}
    assert got == {("a", 0.1): 0.0, ("a", 0.2): 0.5, ("a", 0.3): 0.5, ("a", 0.4): 1.0, ("b", 0.5): 1.0}
    assert calibration.calibrate(df.limit(0), "m", "s", "y").count() == 0
    rng = np.random.default_rng(5)
    rows = [("r", float(s), int(rng.random() < s)) for s in rng.integers(0, 150, 900) / 150]
    got = (calibration.calibrate(spark.createDataFrame(rows, df.schema), "m", "s", "y").toPandas().sort_values("s"))
    assert np.allclose(got["calibrated"], isotonic(got["n"], got["n_fraud"]))


def test_reasons_are_the_largest_drops_of_the_score(spark, sf01):
    got = bill_scoring.explain_bill_scores(spark, sf01).cache()
    rows = bill_scoring.bill_rows(spark, sf01)
    assert got.count() == rows.where("ano_mes_ref > 202609").count()
    learned = rows.where("ano_mes_ref <= 202609 and fraude is not null").toPandas()
    typical = {c: float(learned[c].median()) for c in BILL_NUMERIC}
    for c in BILL_CATEGORIES:
        typical[c] = learned[c].value_counts().sort_index().idxmax()
    model = bill_scoring.fit_bill_model(rows)
    few = rows.where("ano_mes_ref > 202609").orderBy(*BILL_KEYS, "vlr_fatura").limit(25).withColumn(
        "row", F.monotonically_increasing_id()).toPandas()
    schema = ", ".join(f"{c} {'string' if c in BILL_CATEGORIES else 'double'}" for c in BILL_FEATURES)

    def scores(changed):
        values = few[BILL_FEATURES].astype(object).where(few[BILL_FEATURES].notna(), None)
        if changed:
            values[changed] = typical[changed]
        data = [(i, *(v if v is None or isinstance(v, str) else float(v) for v in r))
                for i, r in enumerate(values.itertuples(index=False))]
        out = model.transform(spark.createDataFrame(data, f"i int, {schema}")).select("i", "probability").collect()
        return np.array([r["probability"][1] for r in sorted(out, key=lambda r: r["i"])])

    full = scores(None)
    effects = {c: full - scores(c) for c in BILL_FEATURES}
    found = got.toPandas()
    for i, row in few.iterrows():
        same = found[(found["cpf_cnpj"] == row["cpf_cnpj"]) & (found["id_cartao"] == row["id_cartao"])
                     & (found["ano_mes_ref"] == row["ano_mes_ref"]) & np.isclose(found["probability"], full[i])]
        want = sorted(((e[i], c) for c, e in effects.items() if e[i] > 1e-12), reverse=True)[:3]
        assert len(same)
        for j, (effect, feature) in enumerate(want, start=1):
            assert np.isclose(same.iloc[0][f"effect_{j}"], effect)
            assert same.iloc[0][f"reason_{j}"] == feature
    assert BILL_LABEL in got.columns
