"""Questions about readings get the figures of the buildings and days they name."""

from __future__ import annotations

from datetime import datetime, timezone

from lumenlake.operators.figures import NO_FIGURES, answer_about_readings


def test_answers_name_figures(spark):
    def at(day):
        return datetime(2026, 3, day, 12, tzinfo=timezone.utc)

    silver = spark.createDataFrame([
        ("m1", "BLD-1", 2.0, at(1)), ("m2", "BLD-1", 3.5, at(2)), ("m2", "BLD-1", -9.0, at(2)), ("m3", "BLD-10", 7.0, at(2)), ("m4", "", 1.0, at(1)), ("m1", "BLD-1", float("nan"), at(3)), ("m1", "BLD-1", float("inf"), at(3)),
    ], "meter_id string, building string, consumption_kwh double, timestamp timestamp")
    questions = spark.createDataFrame([
        (1, "What is the demand of bld-1?"), (2, "BLD-1 and BLD-10 on 2026-03-02, please"), (3, "How is BLD-2 doing?"), (4, None), (5, ""), (6, "BLD-10 on 2026-03-01"), (7, "a" + "-a" * 100_000),
    ], "query_id long, question string")
    got = {r.query_id: r for r in answer_about_readings(questions, silver).collect()}
    assert got[1].answer == "[1] BLD-1: 5.50 kWh (2 readings, 2026-03-01 to 2026-03-02)"
    assert [(f.building, f.total_readings, f.total_consumption) for f in got[2].figures] == [("BLD-1", 1, 3.5), ("BLD-10", 1, 7.0)]
    assert got[2].answer.startswith("[1] BLD-1: 3.50 kWh") and "\n[2] BLD-10: 7.00 kWh" in got[2].answer
    assert all(got[i].answer == NO_FIGURES and got[i].figures is None for i in (3, 4, 5, 6))


FORMS = {  # made-up questions, with the figure that each must get
    "How much energy did BLD-1 use on 1 March 2026?": "BLD-1: 2.00 kWh (1 readings, 2026-03-01 to 2026-03-01)",
    " WHAT WAS THE TOTAL CONSUMPTION OF BLD-1 FROM 2026-03-01 TO 2 MARCH 2026? ": "BLD-1: 6.00 kWh (3 readings, 2026-03-01 to 2026-03-02)",
    "What was the average reading of bld-1 in March 2026?": "BLD-1: 2.00 kWh a reading on average (3 readings, 2026-03-01 to 2026-03-02)",
    "What was the highest reading of BLD-1 so far?": "BLD-1: 8.00 kWh in its highest reading (4 readings, 2026-03-01 to 2026-04-03)",
    "What was the lowest reading of BLD-1 so far?": "BLD-1: 1.00 kWh in its lowest reading (4 readings, 2026-03-01 to 2026-04-03)",
    "How many readings did BLD-1 send in April 2026?": "BLD-1: 1 readings (1 readings, 2026-04-03 to 2026-04-03)",
    "Which building used the most energy in March 2026?": "BLD-2: 7.00 kWh, the most of all buildings (1 readings, 2026-03-02 to 2026-03-02)",
    "Which building used the most energy so far?": "BLD-1: 14.00 kWh, the most of all buildings (4 readings, 2026-03-01 to 2026-04-03)",
    "Which building used the most energy on 2025-01-01?": None, "How much energy did BLD-1 use on 2026-02-31?": None,
    "Who looks after the meters in BLD-1?": None, "Is BLD-1 heated at weekends?": None, "hello": None, "How much energy did BLD-1 use in May 2026?": None,
}


def test_forms_of_questions(spark):
    silver = spark.createDataFrame([("m", b, kwh, datetime(2026, month, day, 12, tzinfo=timezone.utc)) for b, kwh, month, day in [
        ("BLD-1", 2.0, 3, 1), ("BLD-1", 3.0, 3, 2), ("BLD-1", 1.0, 3, 2), ("BLD-1", 8.0, 4, 3), ("BLD-2", 7.0, 3, 2)]], "meter_id string, building string, consumption_kwh double, timestamp timestamp")
    got = answer_about_readings(spark.createDataFrame(list(enumerate(FORMS)), "query_id long, question string"), silver).collect()
    assert {r.question: r.answer for r in got} == {q: f"[1] {a}" if a else NO_FIGURES for q, a in FORMS.items()}
    assert answer_about_readings(spark.createDataFrame([(1, "Which building used the most energy?")], "query_id long, question string"), silver.limit(0)).first().answer == NO_FIGURES
