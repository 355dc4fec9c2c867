import pyarrow as pa
from pyspark import TaskContext

from furrow.session import HUGE_METHOD_CONF, JIT_METHOD_LIMIT, compiled_stage_limit, stored


def test_compiled_stage_limit_lowers_and_restores(spark):
    before = spark.conf.get(HUGE_METHOD_CONF)
    spark.conf.set(HUGE_METHOD_CONF, "65535")
    try:
        with compiled_stage_limit(spark, 8000):
            assert spark.conf.get(HUGE_METHOD_CONF) == "8000"
            assert spark.range(10).selectExpr("sum(id)").first()[0] == 45
        assert spark.conf.get(HUGE_METHOD_CONF) == "65535"
    finally:
        spark.conf.set(HUGE_METHOD_CONF, before)


def test_compiled_stage_limit_keeps_a_lower_setting(spark):
    before = spark.conf.get(HUGE_METHOD_CONF)
    spark.conf.set(HUGE_METHOD_CONF, "4000")
    try:
        with compiled_stage_limit(spark, 8000):
            assert spark.conf.get(HUGE_METHOD_CONF) == "4000"
        assert spark.conf.get(HUGE_METHOD_CONF) == "4000"
    finally:
        spark.conf.set(HUGE_METHOD_CONF, before)


def test_compiled_stage_limit_restores_after_an_error(spark):
    before = spark.conf.get(HUGE_METHOD_CONF)
    spark.conf.set(HUGE_METHOD_CONF, "65535")
    try:
        try:
            with compiled_stage_limit(spark, 8000):
                raise RuntimeError("stop inside the block")
        except RuntimeError:
            pass
        assert spark.conf.get(HUGE_METHOD_CONF) == "65535"
    finally:
        spark.conf.set(HUGE_METHOD_CONF, before)


def test_stored_tables_are_written_by_compiled_code(spark):
    """Wide projections whose generated code is too long for the JVM's compiler took several times as long."""
    def limit(batches):
        for _ in batches:
            found = TaskContext.get().getLocalProperty(HUGE_METHOD_CONF)
            yield pa.RecordBatch.from_pydict({"found": [found]})

    before = spark.conf.get(HUGE_METHOD_CONF)
    spark.conf.set(HUGE_METHOD_CONF, "65535")
    try:
        table = stored(spark.range(1).mapInArrow(limit, "found string"), "limit")
        assert table.first()["found"] == str(JIT_METHOD_LIMIT)
        assert spark.conf.get(HUGE_METHOD_CONF) == "65535"
    finally:
        spark.conf.set(HUGE_METHOD_CONF, before)
