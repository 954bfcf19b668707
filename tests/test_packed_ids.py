"""Packed ids: the texts they stand for, and how little a build with them moves."""

from mercato.operators.keys import pack_ids, unpack_ids


def test_packed_ids_keep_every_text(spark):
    digits = "0123456789abcdef" * 2
    texts = [digits, digits.upper(), digits + "\n", digits[:-1], digits[:16], "", " ", "\0" * 16, "é" * 8, "0" * 32, None]
    ids = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "n int, order_id string")
    packed = pack_ids(ids)
    assert packed.distinct().count() == packed.select("order_id").distinct().count() == len(texts)
    assert [len(r.order_id) for r in packed.where("n in (0, 9)").collect()] == [16, 16]
    assert [r.order_id for r in unpack_ids(packed).orderBy("n").collect()] == texts
