"""Line checks and time keys agree with a plain-Python statement of the same rules on generated lines."""

from __future__ import annotations

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tillroll.functions.columns import hour_of_time, minute_of_day, time_decimal, time_split
from tillroll.sources.lines import reject_reason

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
CLOCK = re.compile(r"([0-9]+):([0-9]+)(:[0-9]+)?")


def expected_reason(line: str, rule: str) -> str | None:
    if line == "":
        return "empty"
    fields = line.split("\t")
    if len(fields) < 5:
        return "too_few_fields"
    if not DECIMAL.fullmatch(fields[4]):
        return "bad_price"
    if rule == "hour" and not re.match(r"[0-9]+:", fields[1]):
        return "bad_time"
    if rule == "clock" and not CLOCK.fullmatch(fields[1]):
        return "bad_time"
    return None


def expected_times(time: str | None):
    if time is None:
        return None, None, None, None
    head = time.split(":", 1)[0]
    hour = int(head) if re.fullmatch(r"[0-9]+", head) and len(head) < 18 else None
    m = CLOCK.fullmatch(time)
    if m and len(m.group(1)) < 15 and len(m.group(2)) < 15:
        h, mi = int(m.group(1)), int(m.group(2))
        return hour, time[:2], h * 60 + mi, h + mi / 60.0
    return hour, time[:2], None, None


# Made-up field values for the test: well-formed pieces mixed with junk.
times = st.one_of(
    st.from_regex(r"[0-9]{1,2}:[0-9]{2}(:[0-9]{2})?", fullmatch=True),
    st.sampled_from(["bad", "", "25:00", "12h30", "--", "xx:15", ":30", "9:", "09:30:", "1:2:3:4"]),
    st.text(alphabet="0123456789:h ", max_size=8),
)
prices = st.one_of(
    st.from_regex(r"-?[0-9]{1,6}(\.[0-9]{1,4})?([eE][+-]?[0-9]{1,2})?", fullmatch=True),
    st.sampled_from(["abc", "", "n/a", "12,50", ".5", "5.", "+3", "1e", "inf", "NaN", " 12"]),
)
words = st.text(alphabet=st.characters(blacklist_characters="\t\n\r", blacklist_categories=("Cs",)), max_size=6)
lines = st.one_of(
    st.builds(
        lambda d, t, p, ty, pr, rest: "\t".join([d, t, p, ty, pr, *rest]),
        words,
        times,
        words,
        words,
        prices,
        st.lists(words, max_size=2),
    ),
    st.lists(words, max_size=5).map("\t".join),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(lines, min_size=1, max_size=40))
def test_reject_reasons_match_the_rules(spark, batch):
    df = spark.createDataFrame([(i, line) for i, line in enumerate(batch)], "i int, line string")
    got = df.select(
        "i", reject_reason("line", "none").alias("n"), reject_reason("line", "hour").alias("h"),
        reject_reason("line", "clock").alias("c"),
    ).collect()
    for row in got:
        line = batch[row["i"]]
        assert (row["n"], row["h"], row["c"]) == (
            expected_reason(line, "none"),
            expected_reason(line, "hour"),
            expected_reason(line, "clock"),
        ), repr(line)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=st.lists(st.one_of(st.none(), times), min_size=1, max_size=40))
def test_time_keys_match_the_rules(spark, batch):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(batch)], "i int, time string")
    got = df.select(
        "i",
        hour_of_time("time").alias("hour"),
        time_split("time").alias("split"),
        minute_of_day("time").alias("minute"),
        time_decimal("time").alias("decimal"),
    ).collect()
    for row in got:
        assert (row["hour"], row["split"], row["minute"], row["decimal"]) == expected_times(batch[row["i"]]), repr(
            batch[row["i"]]
        )
    assert df.where(F.col("time").isNull()).count() == sum(t is None for t in batch)
