import pytest

from realmstat.operators.attributes import compose_attributes
from realmstat.plans import items
from tests.conftest import data_dir
from tests.oracle import assert_matches

CASES = [
    (items.attribute_composition, items.ATTRIBUTE_COMPOSITION_SQL),
    (items.set_piece_counts, items.SET_PIECE_COUNTS_SQL),
    (items.config_search, items.CONFIG_SEARCH_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, job, sql, scale):
    root = data_dir(scale)
    assert_matches(job(spark, root), sql, root)


def test_compose_rules(spark):
    rows = [(1, "a", "raw", 3.0), (1, "a", "raw", 2.0), (1, "a", "maximum", 4.0), (1, "a", "maximum", 1.0),
            (1, "a", "multiplier", 2.0), (1, "a", "final", 1.5),
            (2, "b", "multiplier", 1.5), (2, "b", "multiplier", 2.0), (3, "c", "final", 7.0)]
    df = spark.createDataFrame(rows, "entity long, attribute string, kind string, value double")
    got = {(r.entity, r.attribute): r.value for r in compose_attributes(df, {"a": 19.0}).collect()}
    assert got == {(1, "a"): 19.0, (2, "b"): 3.0, (3, "c"): 7.0}
