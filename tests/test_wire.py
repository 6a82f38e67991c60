import json
from datetime import datetime


from tests.builders import messages, trade
from tradelake.functions.wire import encode_wire_json, parse_event_time, parse_price
from tradelake.sources import decode_messages, infer_feed_schema


def _decode(spark, values):
    df = messages(spark, [(i, 0, v) for i, v in enumerate(values)])
    return {r.seq: r for r in decode_messages(df).collect()}


def test_times_parse_strictly_and_never_fail(spark):
    texts = ["2024-01-01 10:00:00", "nope", "2024-02-30 00:00:00", "2024-01-01T00:00:00",
             "2024-01-01 00:00:00.5", "2024-1-1 0:0:0", "", " 2024-01-01 10:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_event_time("t").alias("v")).collect()]
    assert got[0] == datetime(2024, 1, 1, 10, 0, 0)
    assert got[1:] == [None] * (len(texts) - 1)


def test_prices_accept_numbers_and_plain_decimal_text(spark):
    texts = ["12", "12.5", "-3.25", "1e5", "12.5\n", "x", "", "12,50", "NaN", " 12.5", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(parse_price("t").alias("v")).collect()]
    assert got == [12.0, 12.5, -3.25] + [None] * 8


def test_corrupt_bodies_are_flagged_and_fields_read_exactly(spark):
    good = trade("a", "2024-01-01 10:00:00", "NRDX", "12.5", "Sale", name="Zelé")
    escaped = good.replace("Zelé", "Zel\\u00e9")
    extra = json.dumps({**json.loads(good), "note": "x" * 50, "Operation_id": "other"})
    missing = json.dumps({k: v for k, v in json.loads(good).items() if k != "price"})
    bodies = [good, escaped, extra, missing, "", "null", "[" + good + "]", good[:30],
              "<html>503</html>", good + " trailing", good + good, good + " }", good + "," + good]
    rows = _decode(spark, bodies)
    assert [rows[i].is_corrupt for i in range(len(bodies))] == [False] * 4 + [True] * 9
    assert rows[0].price == 12.5 and rows[0].operation == "Sale"
    assert rows[0].person_name == rows[1].person_name == "Zelé"
    assert rows[2].operation_id == "a"
    assert rows[3].price is None
    assert all(rows[i].operation_id is None for i in range(4, len(bodies)))


def test_only_json_numbers_may_have_an_exponent(spark):
    rows = _decode(spark, ['{"price": 1e5}', '{"price": "1e5"}', '{"price": "12.5"}', '{"price": true}', '{"price": null}'])
    assert [rows[i].price for i in range(5)] == [100000.0, None, 12.5, None, None]


def test_filtered_decoding_parses_each_body_once(spark):
    df = decode_messages(messages(spark, [(0, 0, "{}")])).where("NOT is_corrupt AND price > 1")
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") + plan.count("parse_json") == 1, plan


def test_encoding_round_trips_through_decoding(spark):
    base = spark.createDataFrame(
        [("a", "Né", "X^Y", datetime(2024, 1, 1, 10, 0, 0), "NRDX", "USD", 12.5, "sale"),
         ("b", None, None, None, None, None, None, None),
         ("c", "q\"uote", "Z", datetime(2025, 3, 3, 23, 59, 59), "", "EUR", 2.675, "buy")],
        "operation_id string, person_name string, symbol string, timestamp timestamp, "
        "exchange string, currency string, price double, operation string")
    encoded = base.select(encode_wire_json().alias("value"))
    msgs = messages(spark, [(i, 0, r.value) for i, r in enumerate(encoded.collect())])
    decoded = decode_messages(msgs).orderBy("seq").collect()
    assert not any(r.is_corrupt for r in decoded)
    for src, back in zip(base.collect(), decoded):
        for col in ("operation_id", "person_name", "symbol", "timestamp", "exchange", "currency",
                    "operation"):
            assert getattr(src, col) == getattr(back, col)
    assert [r.price for r in decoded] == [12.5, None, 2.68]
    assert json.loads(encoded.collect()[1].value)["timestamp"] is None
    assert json.loads(encoded.first().value)["timestamp"] == "2024-01-01 10:00:00"
    assert list(json.loads(encoded.collect()[1].value)) == [
        "operation_id", "person_name", "symbol", "timestamp", "exchange", "currency", "price",
        "operation"]


def test_feed_schema_inference(spark):
    bodies = ['{"a": 1, "b": 1.5, "c": "x", "d": null, "e": 2}', '{"a": 2, "b": 2, "c": 3, "e": "3"}',
              "not json"]
    df = messages(spark, [(i, 0, v) for i, v in enumerate(bodies)])
    got = {r.field: (r.data_type, r.n_present) for r in infer_feed_schema(df).collect()}
    assert got == {"a": ("bigint", 2), "b": ("double", 2), "c": ("string", 2),
                   "d": ("string", 1), "e": ("string", 2)}


def test_schema_tells_whole_numbers_by_how_they_are_written(spark):
    bodies = ['{"a": 1, "b": 100.0, "c": 1e2, "d": 123456789012345678901234567890123456789012, "e": "1", "f": null}',
              '{"a": -7, "b": 1, "c": 1, "d": 1, "e": 1}']
    got = infer_feed_schema(messages(spark, [(i, 0, v) for i, v in enumerate(bodies)])).collect()
    assert {r.field: r.data_type for r in got} == {
        "a": "bigint", "b": "double", "c": "double", "d": "bigint", "e": "string", "f": "string"}
