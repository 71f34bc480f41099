"""Tuning with resampling inside each fold."""
from churnlab.plans import modelling


def test_resampled_tree_tuning_reports_the_whole_grid(spark, sf_small):
    rows = modelling.resampled_tree_tuning(spark, sf_small).collect()
    assert {(r.sampler, r.max_depth, r.max_bins) for r in rows} == {
        (s, d, b) for s in ("ros", "rus") for d in (2, 5, 10) for b in (10, 20, 30)
    }
    assert len(rows) == 18
    assert all(0 <= r.min_f1 <= r.mean_f1 <= r.max_f1 <= 1 for r in rows)
    for sampler in ("ros", "rus"):
        mine = [r for r in rows if r.sampler == sampler]
        best = min(mine, key=lambda r: (-r.mean_f1, r.max_depth, r.max_bins))
        assert [r for r in mine if r.is_best] == [best]
