"""Property test: Spark's rule evaluation equals a plain-Python evaluation of the same rules on
randomly built rows, including odd ones (NULLs, NaN, boundaries, junk and impossible times)."""

import datetime as dt
import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rowcheck.operators.rules import RunContext, evaluate_events, silver_rows, undecided_rows, violation_rows

AS_OF = dt.datetime(2025, 4, 10, 12, 0, 0, tzinfo=dt.timezone.utc)
LAYOUT = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$")


def python_instant(text):
    if text is None:
        return None
    m = LAYOUT.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, off = m.groups()
    try:
        micros = int((frac[1:] + "000000")[:6]) if frac else 0
        tz = dt.timezone.utc
        if off and off != "Z":
            sign = 1 if off[0] == "+" else -1
            tz = dt.timezone(sign * dt.timedelta(hours=int(off[1:3]), minutes=int(off[4:6])))
        return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), micros, tzinfo=tz)
    except ValueError:
        return None


def python_flags(row):
    event_time, store, sku, price, qty = row
    ts = python_instant(event_time)
    missing = store is None or sku is None or ts is None
    negative = None if price is None else (not math.isnan(price) and price < 0)
    spike = None if qty is None else qty >= 250
    late = None if ts is None else ts < AS_OF - dt.timedelta(days=2)
    return missing, negative, spike, late


times = st.one_of(
    st.none(),
    st.sampled_from(["", "   ", "junk", "31/03/2025 14:02", "1741083322", "2025-02-30 10:00:00", "2025-03-04T25:61:00+00:00"]),
    st.builds(
        lambda d, sep, frac, off: d.strftime(f"%Y-%m-%d{sep}%H:%M:%S") + frac + off,
        st.datetimes(min_value=dt.datetime(2025, 3, 20), max_value=dt.datetime(2025, 4, 20)),
        st.sampled_from(["T", " "]),
        st.sampled_from(["", ".5", ".123456", ".1234567"]),
        st.sampled_from(["", "Z", "+02:00", "-05:00", "+00:00"]),
    ),
)
rows = st.tuples(
    times,
    st.one_of(st.none(), st.integers(-5, 1200)),
    st.one_of(st.none(), st.sampled_from(["", "A", " a ", "DAI-5177 "])),
    st.one_of(st.none(), st.just(float("nan")), st.just(-0.0), st.floats(-100, 100, allow_nan=False)),
    st.one_of(st.none(), st.integers(-10, 1300), st.sampled_from([249, 250])),
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=1, max_size=40))
def test_evaluation_matches_python(spark, batch):
    df = spark.createDataFrame(batch, "event_time string, store_id int, sku string, price double, quantity int")
    got = evaluate_events(df, AS_OF).collect()
    assert len(got) == len(batch)
    got_pairs = sorted(
        (repr((r["event_time"], r["store_id"], r["sku"], r["price"], r["quantity"])),
         (r["rule_missing_required"], r["rule_negative_price"], r["rule_quantity_spike"], r["rule_late_event"]))
        for r in got
    )
    want_pairs = sorted((repr(tuple(r)), python_flags(r)) for r in batch)
    assert got_pairs == want_pairs
    for r in got:
        flags = (r["rule_missing_required"], r["rule_negative_price"], r["rule_quantity_spike"], r["rule_late_event"])
        if any(f is True for f in flags):
            assert r["dq_status"] == "invalid" and r["violation_reasons"] != ""
        elif any(f is None for f in flags):
            assert r["dq_status"] == "undecided" and r["violation_reasons"] == ""
        else:
            assert r["dq_status"] == "valid" and r["violation_reasons"] == ""
    stamped = RunContext.new().stamp(evaluate_events(df, AS_OF))
    assert silver_rows(stamped).count() + violation_rows(stamped).count() + undecided_rows(stamped).count() == len(batch)
