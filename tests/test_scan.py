"""The sliced running scan equals a plain loop over each key's ordered rows."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rillflow.operators.scan import first_row, id_bucket, last_row, running

rows_strategy = st.lists(
    st.tuples(st.sampled_from(["a", "b", None]), st.one_of(st.none(), st.integers(-5, 5))),
    min_size=0, max_size=40)


def _loop(rows, inclusive, backward):
    out = {}
    keys = {k for _, k, _ in rows}
    for key in keys:
        mine = sorted((i, v) for i, k, v in rows if k == key)
        for pos, (i, _) in enumerate(mine):
            if backward:
                seen = mine[pos:] if inclusive else mine[pos + 1:]
            else:
                seen = mine[:pos + 1] if inclusive else mine[:pos]
            vals = [v for _, v in seen if v is not None]
            last = [(j, v) for j, v in seen if v is not None]
            out[i] = (sum(vals) if vals else None, len(vals),
                      min(vals) if vals else None, max(vals) if vals else None,
                      (max(last)[1] if last else None),
                      (min(seen)[1] if seen else None))
    return out


@settings(max_examples=15, deadline=None)
@given(rows=rows_strategy, width=st.integers(1, 6), inclusive=st.booleans(),
       backward=st.booleans(), keyed=st.booleans())
def test_sliced_scan_matches_loop(spark, rows, width, inclusive, backward, keyed):
    data = [(i, k if keyed else None, v) for i, (k, v) in enumerate(rows)]
    df = spark.createDataFrame(data, "id long, k string, v int")
    aggs = {"s": ("sum", F.col("v")), "c": ("count", F.col("v")),
            "mn": ("min", F.col("v")), "mx": ("max", F.col("v")),
            "last": last_row(["id"], "v", when=F.col("v").isNotNull()),
            "first": first_row(["id"], "v")}
    res = running(df, ["k"] if keyed else [], ["id"], aggs, id_bucket("id", width),
                  inclusive=inclusive, backward=backward).collect()
    expected = _loop(data, inclusive, backward)
    for r in res:
        got = (r.s, r.c, r.mn, r.mx, r["last"]["v"] if r["last"] else None,
               r["first"]["v"] if r["first"] else None)
        assert got == expected[r.id], (r, expected[r.id])
    assert len(res) == len(data)
