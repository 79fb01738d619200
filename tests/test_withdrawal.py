"""A mart after a withdrawal equals one that never saw the bad payloads."""

from dataclasses import replace

from civicmart.plans import mart, withdrawal
from civicmart.sinks.store import TableStore
from civicmart.sources.tables import Sources

from tests.support import data_dir

TABLES = [*mart.STAGED_TABLES.values(), *[f"{t}_quarantine" for t in mart.STAGED_TABLES.values()], mart.COMBINED_TABLE, mart.FINAL_TABLE]


def contents(store):
    return {name: sorted(map(repr, store.read(name).collect())) for name in TABLES}


def test_nothing_of_the_bad_payloads_is_left(spark, scratch):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    sources = Sources.from_dir(spark, data_dir("sf0.001"))
    bad = [withdrawal.fetched_on(p, withdrawal.BAD_DAYS) for p in (sources.indicator_payloads, sources.profile_payloads)]
    clean, mended = TableStore(spark, f"{scratch}/clean"), TableStore(spark, f"{scratch}/mended")
    mart.build_trust_mart(clean, replace(sources, indicator_payloads=sources.indicator_payloads.join(bad[0], "payload_id", "left_anti").select(*sources.indicator_payloads.columns),
                                         profile_payloads=sources.profile_payloads.join(bad[1], "payload_id", "left_anti").select(*sources.profile_payloads.columns)))
    mart.build_trust_mart(mended, sources)
    before, want = contents(mended), contents(clean)
    assert before != want
    assert withdrawal.withdraw_payloads(mended, sources, *bad).count() > 0
    assert contents(mended) == want
    assert withdrawal.withdraw_payloads(mended, sources, *bad).count() == 0
    mart.build_trust_mart(mended, sources)
    assert contents(mended) == want
