"""Jobs over a data folder that holds the standard tables.

Each function takes a session and a folder with ``listens.parquet``,
``listens_test.parquet``, ``tracks.parquet``, ``user_factors.parquet`` and
``item_factors.parquet`` and returns a DataFrame.  Jobs that store tables write
below a new folder inside the session's shared checkpoint folder
(``spark.checkpoint.dir``), so repeated runs never overwrite each other.

The default parameters are the standard experiment: support above 5, half the
users sampled with seed 42, an 80/20 split per pair, damping 10 and lists of
100 items.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrank.operators import als as als_ops
from feedrank.operators import approx
from feedrank.operators import canonical, dictionary, metrics, reasons, refresh, returns, sessions, similar, spellings, support, topk
from feedrank.operators import popularity as pop
from feedrank.operators import sampling
from feedrank.plans import encode as encode_plans
from feedrank.plans import popularity as pop_plans
from feedrank.plans import backtest, models, prepare, profiles, promote, recommend, scoring
from feedrank.session import cut_lineage, new_work_dir
from feedrank.sources import factors as factor_store
from feedrank.sources import live, published
from feedrank.sources import splits as split_store
from feedrank.sources import views
from feedrank.sources import tables
from feedrank.sources.listens import dated_plays, plays, scan_interactions as scan_log
from feedrank.streaming import charts as stream_charts
from feedrank.streaming import counts as stream_counts
from feedrank.streaming import listens as stream_listens

BETA = 10
K = 100

log = logging.getLogger("feedrank")


def _train_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(tables.read_train_log(spark, data_dir))


def _test_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays(tables.read_test_log(spark, data_dir))


def _splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared train and validation rows, computed once per call and
    checkpointed, since every consumer reads them in several branches."""
    return prepare.prepare_counts(_train_plays(spark, data_dir), materialize=True)


def _split(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return _splits(spark, data_dir).where(F.col("split") == name).select("user_id", "item_id", "frequency")


def _test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts of the test log, stored once like the splits, since jobs number, score and count them in turn."""
    return cut_lineage(prepare.test_counts(_test_plays(spark, data_dir)), "test-counts")


# --- scans and profiles -----------------------------------------------------

def scan_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of the full training log (variant 'all')."""
    return scan_log(spark, tables.listen_variants(spark, data_dir), "all")


def log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners, distinct recordings and plays of the training log."""
    return support.log_profile(_train_plays(spark, data_dir))


def test_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct listeners, distinct recordings and plays of the later test log."""
    return support.log_profile(_test_plays(spark, data_dir))


def item_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings with more than five distinct listeners in the training log."""
    return support.item_support(support.play_counts(_train_plays(spark, data_dir)))


def user_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listeners with more than five distinct recordings in the training log."""
    return support.user_support(support.play_counts(_train_plays(spark, data_dir)))


def support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training plays whose recording and listener pass the support thresholds, tested once."""
    return support.support_filter(_train_plays(spark, data_dir))


def filtered_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size of the training log after the one-pass support filter."""
    counts = prepare.filtered_counts(_train_plays(spark, data_dir))
    return counts.agg(
        F.count_distinct("user_id").alias("num_users"),
        F.count_distinct("item_id").alias("num_items"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("num_interactions"),
    )


def play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listener and recording of the training log, with its number of plays."""
    return support.play_counts(_train_plays(spark, data_dir))


def mbid_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts of the training log per listener and canonical recording."""
    return canonical.canonical_counts(play_counts(spark, data_dir), tables.read_tracks(spark, data_dir))


def filtered_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts after the one-pass support filter: the table the splits are drawn from."""
    return prepare.filtered_counts(_train_plays(spark, data_dir))


def iterated_support_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays of the stable support core: every recording and listener keeps more than five partners."""
    kept, rounds = support.iterated_support_filter(_train_plays(spark, data_dir))
    log.info("support filter stable after %d removing rounds", rounds)
    return kept


# --- sampling and splits ----------------------------------------------------

def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The reproducible half sample of the listeners who survive the support filter."""
    return sampling.sample_users(prepare.filtered_counts(_train_plays(spark, data_dir)))


def sampled_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered play counts of the sampled listeners."""
    return prepare.sampled_counts(_train_plays(spark, data_dir))


def split_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """About 80 percent of each sampled listener's play counts, drawn per pair."""
    return sampling.split_train(prepare.sampled_counts(_train_plays(spark, data_dir)))


def split_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sampled play counts that did not go to train."""
    return sampling.split_validation(prepare.sampled_counts(_train_plays(spark, data_dir)))


def prepare_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole preparation job; returns the stored train and validation rows."""
    result = prepare.prepare_splits_job(tables.read_train_log(spark, data_dir), new_work_dir(spark, "splits"))
    log.info("log before filter: %s; after: %s; split sizes: %s",
             result.profile_before.asDict(), result.profile_after.asDict(), result.sizes)
    return result.splits.select("user_id", "item_id", "frequency", "split")


def split_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per prepared split."""
    return prepare.split_sizes(_splits(spark, data_dir))


def user_item_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings per listener in each prepared split."""
    return prepare.user_item_counts(_splits(spark, data_dir))


def split_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and validation sizes of listeners present in both splits."""
    return prepare.split_audit(_splits(spark, data_dir))


def most_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty listeners with the most prepared rows."""
    return prepare.most_active_users(prepare.split_audit(_splits(spark, data_dir)))


def prepare_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole test preparation job; returns the stored test rows."""
    profile, stored = prepare.prepare_test_job(tables.read_test_log(spark, data_dir), new_work_dir(spark, "splits"))
    log.info("test log: %s", profile.asDict())
    return stored


def _store_all_splits(spark: SparkSession, data_dir: str) -> str:
    root = new_work_dir(spark, "splits")
    prepare.prepare_splits_job(tables.read_train_log(spark, data_dir), root)
    prepare.prepare_test_job(tables.read_test_log(spark, data_dir), root)
    return root


def write_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store all three splits in one table and read the whole table back."""
    return split_store.read_split_table(spark, _store_all_splits(spark, data_dir))


def scan_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored test split, read back by name."""
    return split_store.scan_splits(spark, _store_all_splits(spark, data_dir), "test")


# --- popularity -------------------------------------------------------------

def damped_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damped popularity (beta 10) of every recording in the train split."""
    return pop.damped_popularity(_split(spark, data_dir, "train"), BETA)


def popular_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred most popular recordings (beta 10), in rank order."""
    return pop.popular_topk(pop.damped_popularity(_split(spark, data_dir, "train"), BETA), K)


def popularity_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shared top-100 list for every validation listener."""
    splits = _splits(spark, data_dir)
    train = splits.where(F.col("split") == "train")
    users = splits.where(F.col("split") == "validation").select("user_id")
    return pop.popularity_recommend(users, pop.popular_topk(pop.damped_popularity(train, BETA), K), K)


def ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each listener's held-out recordings in validation and in test, as sorted arrays."""
    val = _split(spark, data_dir, "validation").withColumn("split", F.lit("validation"))
    test = _test_counts(spark, data_dir)
    heldout = val.select("split", "user_id", "item_id").unionByName(test.select("split", "user_id", "item_id"))
    return metrics.ground_truth(heldout, ["split"])


def popularity_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation MAP, precision and NDCG at 100 of the beta-10 popularity list."""
    return pop_plans.popularity_validate(_splits(spark, data_dir), BETA, K)


def popularity_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation metrics for beta 0, 10, ..., 90 with the best beta marked."""
    return pop_plans.popularity_sweep(_splits(spark, data_dir), pop.DEFAULT_BETAS, K)


def _best_beta(splits: DataFrame) -> int:
    best = pop_plans.best_params(pop_plans.popularity_sweep(splits, pop.DEFAULT_BETAS, K), "beta", ["beta"]).first()
    return best["beta"] if best is not None else BETA


def best_params(spark: SparkSession, data_dir: str) -> DataFrame:
    """The beta with the highest validation MAP."""
    return pop_plans.best_params(popularity_sweep(spark, data_dir), "beta", ["beta", "map_at_k"])


def popularity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best beta of the validation sweep, scored on the test log."""
    splits = _splits(spark, data_dir)
    return pop_plans.popularity_test(splits, _test_counts(spark, data_dir), _best_beta(splits), K)


def popular_chart_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-100 list with artist and title from the catalog."""
    top = popular_topk(spark, data_dir)
    return pop_plans.chart_titles(top, tables.read_tracks(spark, data_dir))


# --- metrics on the popularity lists ----------------------------------------

def _popularity_lists(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    splits = _splits(spark, data_dir)
    train = splits.where(F.col("split") == "train")
    val = splits.where(F.col("split") == "validation").select("user_id", "item_id")
    recs = pop.popularity_recommend(val.select("user_id"), pop.popular_topk(pop.damped_popularity(train, BETA), K), K)
    return recs, val


def eval_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation listener's popularity list beside their held-out recordings."""
    recs, val = _popularity_lists(spark, data_dir)
    return metrics.eval_pairs(recs, metrics.ground_truth(val))


def user_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener AP, precision and NDCG at 100 of the popularity list on validation."""
    recs, val = _popularity_lists(spark, data_dir)
    users = metrics.evaluated_users(recs, val)
    return metrics.per_user_metrics(users, metrics.list_hits(recs, val, K), K).select(
        "user_id", "truth_size", "hits", "ap", "precision", "ndcg")


def _mean(spark: SparkSession, data_dir: str) -> DataFrame:
    recs, val = _popularity_lists(spark, data_dir)
    return metrics.ranking_metrics(recs, val, K)


def map_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean average precision at 100 of the popularity list on validation."""
    return _mean(spark, data_dir).select("num_users", "map_at_k")


def precision_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean precision at 100 of the popularity list on validation."""
    return _mean(spark, data_dir).select("num_users", "precision_at_k")


def ndcg_at_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean NDCG at 100 of the popularity list on validation."""
    return _mean(spark, data_dir).select("num_users", "ndcg_at_k")


# --- dictionaries and matrices ----------------------------------------------

def _all_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return _splits(spark, data_dir).unionByName(_test_counts(spark, data_dir))


def encode_item_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense 1-based number per recording of all three splits."""
    return dictionary.encode_item_ids(_all_splits(spark, data_dir))


def encode_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One dense 1-based 32-bit number per listener of all three splits."""
    return dictionary.encode_user_ids(_all_splits(spark, data_dir))


def _universe(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return dictionary.encode_both(_all_splits(spark, data_dir))


def id_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """0-based matrix indices of every listener and recording of the three splits."""
    users, items = _universe(spark, data_dir)
    return dictionary.id_universe(users, items)


def interaction_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The train split's matrix on the shared indices."""
    users, items = _universe(spark, data_dir)
    return dictionary.interaction_matrix(_split(spark, data_dir, "train"), users, items)


def encode_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole encoding job over freshly stored splits; returns the encoded rows."""
    split_root = _store_all_splits(spark, data_dir)
    return encode_plans.encode_splits_job(spark, split_root, new_work_dir(spark, "encoded")).encoded


def sample_model_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The second, independent half sample of training listeners that the factor models use."""
    return sampling.sample_users(_split(spark, data_dir, "train"), salt=sampling.MODEL_SALT)


# --- stored factor models ---------------------------------------------------

def _stored_model(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return (factor_store.read_user_factors(spark, tables.table_path(data_dir, tables.USER_FACTORS)),
            factor_store.read_item_factors(spark, tables.table_path(data_dir, tables.ITEM_FACTORS)))


def factor_topk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 recordings of every listener of the stored model."""
    users, items = _stored_model(spark, data_dir)
    return topk.factor_topk(users, items, K)


def factor_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-listener precision at 100 of the stored model on the test log."""
    users, items = _stored_model(spark, data_dir)
    per_user = scoring.factor_user_metrics(users, items, metrics.truth_pairs(_test_plays(spark, data_dir)), K)
    return per_user.select("user_id", F.col("precision").alias("precision_at_k"))


def saved_model_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test MAP, precision and NDCG at 100 of the stored model."""
    users, items = _stored_model(spark, data_dir)
    return scoring.evaluate_factors(users, items, metrics.truth_pairs(_test_plays(spark, data_dir)), K)


def refresh_user_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vectors of all listeners of both logs for the stored model's items, so that new
    listeners and plays count without a refit; stored as a user table of the model."""
    users, items = _stored_model(spark, data_dir)
    counts = support.play_counts(_train_plays(spark, data_dir).unionByName(_test_plays(spark, data_dir)))
    path = new_work_dir(spark, "refreshed") + "/user_factors"
    refresh.refresh_user_factors(counts, items, users).withColumn("bias", F.lit(0.0)).write.parquet(path)
    log.info("refreshed listener vectors stored at %s", path)
    return spark.read.parquet(path).drop("bias")


# --- ALS and WARP -----------------------------------------------------------

def als_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Factors of ALS (rank 20, reg 0.1, alpha 1, 5 iterations, seed 42): ``side, id, features``."""
    fitted = models.als_fit(_splits(spark, data_dir), _test_counts(spark, data_dir))
    log.info("ALS fit in %.2f s", fitted.fit_seconds)
    return als_ops.factors_long(fitted.user_factors, fitted.item_factors)


def als_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 recordings per validation listener from ALS with the default configuration."""
    splits = _splits(spark, data_dir)
    fitted = models.als_fit(splits, _test_counts(spark, data_dir))
    return models.als_recommend(fitted, models.split_rows(splits, "validation"), K)


def als_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """ALS with the default configuration: validation and test metrics; the model is saved."""
    ev = models.als_evaluate(_splits(spark, data_dir), _test_counts(spark, data_dir), k=K,
                             model_root=new_work_dir(spark, "als"))
    log.info("ALS fit in %.2f s; model saved at %s", ev.fitted.fit_seconds, ev.model_root)
    return ev.results


def als_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 27-configuration ALS grid by validation MAP, with the winner scored on test."""
    search = models.als_grid_search(_splits(spark, data_dir), _test_counts(spark, data_dir),
                                    new_work_dir(spark, "als-grid"), k=K)
    return search.results


def warp_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARP factors (rank 10, learning rate 0.05, 10 draws, 1 epoch): ``side, id, features, bias``."""
    model = models.warp_fit(_splits(spark, data_dir), _test_counts(spark, data_dir))
    log.info("WARP fit in %.2f s over %d sub-epochs", model.fitted.fit_seconds, model.fitted.sub_epochs)
    return model.decoded


def warp_recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 recordings per test listener from WARP with the default parameters."""
    test = _test_counts(spark, data_dir)
    model = models.warp_fit(_splits(spark, data_dir), test)
    return models.warp_recommend(model, test.select("user_id"), K)


def warp_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """WARP with the default parameters: validation and test metrics; the factors are saved."""
    root = new_work_dir(spark, "warp")
    model, results = models.warp_evaluate(_splits(spark, data_dir), _test_counts(spark, data_dir), k=K,
                                          model_root=root)
    log.info("WARP fit in %.2f s; factors saved at %s", model.fitted.fit_seconds, root)
    return results


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Popularity, ALS and WARP on the same listeners of validation and test."""
    splits = _splits(spark, data_dir)
    test = _test_counts(spark, data_dir)
    beta = _best_beta(splits)
    search = models.als_grid_search(splits, test, new_work_dir(spark, "als-grid"), k=K)
    return models.model_comparison(splits, test, beta, (search.user_factors, search.item_factors), K)


def promote_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new ALS model of the full training log against the stored one on the test log; the better one is live."""
    root = new_work_dir(spark, "models")
    live.make_live(spark, f"{root}/live", "saved", *(tables.table_path(data_dir, t) for t in (tables.USER_FACTORS, tables.ITEM_FACTORS)))
    scores = promote.promote_model(play_counts(spark, data_dir), _test_plays(spark, data_dir), f"{root}/live", f"{root}/new", K)
    log.info("live model: %s", live.live_row(spark, f"{root}/live").asDict())
    return scores


# --- approximate profiles -----------------------------------------------------

def approx_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners and recordings, exact plays, of the training log."""
    return approx.approx_log_profile(_train_plays(spark, data_dir))


def approx_item_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct listeners and exact plays of every recording."""
    return approx.approx_item_listeners(_train_plays(spark, data_dir))


def approx_popular_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recordings with at least one percent of all plays, found with mergeable summaries."""
    return approx.heavy_hitters(_train_plays(spark, data_dir))


# --- incremental counts and streams -------------------------------------------

def merge_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the training log's counts, merge the test log in as one batch, then
    merge the same batch again, which replaces it; returns the table's counts."""
    root = new_work_dir(spark, "counts")
    stream_counts.store_batch(play_counts(spark, data_dir), root, "listens")
    for _ in range(2):
        stream_counts.store_batch(support.play_counts(_test_plays(spark, data_dir)), root, "listens_test")
    return stream_counts.read_counts(spark, root)


def ingest_listens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the training log into a clean play table (null keys quarantined)."""
    root = new_work_dir(spark, "ingest")
    paths = stream_listens.IngestPaths(f"{root}/clean", f"{root}/quarantine", f"{root}/checkpoints")
    stream_listens.ingest_listens(spark, tables.table_path(data_dir, tables.LISTENS), paths)
    return stream_listens.read_clean(spark, paths)


def _streamed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_work_dir(spark, "stream-counts")
    stream_counts.stream_play_counts(spark, tables.table_path(data_dir, tables.LISTENS), f"{root}/table", f"{root}/checkpoint")
    return stream_counts.read_counts(spark, f"{root}/table")


def stream_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Play counts kept by streaming the training log into a stored count table."""
    return _streamed_counts(spark, data_dir)


def stream_item_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plays and distinct listeners per recording from the streamed count table."""
    return stream_counts.item_listeners(_streamed_counts(spark, data_dir))


def stream_weekly_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly top-100 charts with movement, kept by streaming the training log."""
    root = new_work_dir(spark, "weekly-charts")
    stream_charts.stream_weekly_charts(spark, tables.table_path(data_dir, tables.LISTENS), root, f"{root}/checkpoint")
    return stream_charts.read_charts(spark, root)


# --- how people listen ----------------------------------------------------------

def listening_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and size of every sitting of every listener of the training log."""
    return sessions.listening_sessions(dated_plays(tables.read_train_log(spark, data_dir)))


def next_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hundred recordings that most listeners play right after each recording."""
    return sessions.next_items(dated_plays(tables.read_train_log(spark, data_dir)), K)


def last_artist_play(spark: SparkSession, data_dir: str) -> DataFrame:
    """When the listener of each test play last heard its artist before, in either log."""
    return returns.last_artist_play(dated_plays(tables.read_test_log(spark, data_dir)), dated_plays(tables.read_train_log(spark, data_dir)),
                                    tables.read_tracks(spark, data_dir))


# --- lists for listeners --------------------------------------------------------

def similar_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every well-supported recording, the hundred that share the most listeners with it."""
    return similar.similar_items(prepare.filtered_counts(_train_plays(spark, data_dir)), k=K)


def recommend_unseen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-100 lists without what the listener already played, from the chart and from the stored model."""
    lists = cut_lineage(recommend.recommend_unseen(_splits(spark, data_dir), *_stored_model(spark, data_dir), BETA, K), "unseen-lists")
    for row in metrics.mean_metrics(lists, ["model"]).collect():
        log.info("lists of unseen items: %s", row.asDict())
    return lists


def publish_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred recordings with titles for every known listener, stored as the published lists."""
    users, items = _stored_model(spark, data_dir)
    listeners = _logged_users(spark, data_dir).union(users.select("user_id"))
    lists = recommend.published_lists(listeners, prepare.filtered_counts(_train_plays(spark, data_dir)), users, items,
                                      tables.read_tracks(spark, data_dir), BETA, K)
    root = new_work_dir(spark, "published")
    log.info("lists published at %s", published.publish(lists, root))
    return published.read_published(spark, root)


def explain_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every recording on the stored model's lists, the most similar one in the listener's history."""
    users, items = _stored_model(spark, data_dir)
    return reasons.explain_lists(topk.factor_topk(users, items, K), _train_plays(spark, data_dir), items)


def _logged_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everyone named in either log, also by a play without a recording."""
    logs = tables.read_train_log(spark, data_dir).select("user_id").union(tables.read_test_log(spark, data_dir).select("user_id"))
    return logs.where("user_id is not null").distinct()


# --- the catalog ---------------------------------------------------------------

def match_recordings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The canonical recording of every track that lacks one, found by artist and title under other spellings."""
    matched = cut_lineage(spellings.match_spellings(tables.read_tracks(spark, data_dir)), "matched")
    log.info("tracks of known recordings, matched without their own row: %s", spellings.match_quality(matched).asDict())
    return matched.where("known_mbid is null").select("recording_msid", "recording_mbid", "edits")


# --- reports ------------------------------------------------------------------

def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late, future-dated and broken-clock plays of the training log per month of arrival."""
    return profiles.late_arrivals(tables.read_train_log(spark, data_dir))


def chart_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well charts of the last 1, 3, 6 and 12 months foretell each month of both logs."""
    both = tables.read_train_log(spark, data_dir).unionByName(tables.read_test_log(spark, data_dir))
    return backtest.chart_window_sweep(dated_plays(both), beta=BETA, k=K)


def catalog_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the stored model's catalog its top-100 lists ever show."""
    users, items = _stored_model(spark, data_dir)
    return profiles.catalog_coverage(topk.factor_topk(users, items, K), items)


# --- SQL views and small building blocks ------------------------------------

def sql_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training log's profile, written in SQL over a ``listens`` view."""
    log = tables.read_train_log(spark, data_dir)
    return views.sql_over(spark, {"listens": log}, support.LOG_PROFILE_SQL.format(log="listens"))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The users of the training log's plays."""
    return _train_plays(spark, data_dir).select("user_id").distinct()


def restrict_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filtered play counts of an explicit user set (the sampled users), by semi join."""
    counts = prepare.filtered_counts(_train_plays(spark, data_dir))
    return sampling.restrict_to_users(counts, sampling.sample_users(counts))


def pair_with_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each validation user's popularity list beside their held-out items."""
    return eval_pairs(spark, data_dir)


def project_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """``user_id, item_idx, frequency`` of the train split on the shared item dictionary."""
    splits = _splits(spark, data_dir)
    items = dictionary.encode_item_ids(splits.unionByName(_test_counts(spark, data_dir)))
    return dictionary.encode(splits.where(F.col("split") == "train"), items=items) \
                     .select("user_id", "item_idx", "frequency")


def recommended_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model's top-100 list of every user as an ordered array of ids."""
    users, items = _stored_model(spark, data_dir)
    return metrics.list_arrays(topk.factor_topk(users, items, K))
