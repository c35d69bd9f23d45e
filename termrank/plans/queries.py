"""Named queries over a data folder holding the landed tables as ``<name>.parquet``.

Each function takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write a
table and return it read back write to a folder of their own per call, so a later call on
other data never changes the rows of a DataFrame returned earlier. The tables are
``reviews`` (review records), ``review_lines`` (raw JSON Lines files, one row per line),
``stop_lines`` (stop-word files), ``count_lines`` (corpus-size files) and ``report_lines``
(saved reports). Jobs that write files put them under the session's work folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termrank.operators import corpus as corpus_ops
from termrank.operators import collocations as pairs_of_terms
from termrank.operators import counts, profile, scoring, sentiment, significance
from termrank.functions.labels import helpfulness_label
from termrank.functions.time import utc_month
from termrank.session import materialize, work_path
from termrank.sources import stop_lists
from termrank.sources.tables import read_reviews, read_table

TOP_K = 75
SELECTION_SIZES = (10, 25, 75, 200)


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_reviews(spark, data_dir)


def _job_folder(spark: SparkSession, data_dir: str, job: str) -> str:
    """The output folder of a job over one data folder; every run adds a version that replaces the last."""
    return work_path(spark, job, hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12])


def _stop(spark: SparkSession, data_dir: str, lists=("default",)) -> DataFrame:
    return stop_lists.stop_terms(read_table(spark, data_dir, "stop_lines"), lists)


def _corpus(spark: SparkSession, data_dir: str, **kw) -> DataFrame:
    return corpus_ops.project_corpus(_reviews(spark, data_dir), **kw)


def _distinct_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Id, label and text of one record per review id; only the columns this needs are shuffled."""
    reviews = _reviews(spark, data_dir).select("review_id", "arrival_time", "category", "review_text")
    return corpus_ops.project_corpus(profile.dedupe_reviews(reviews))


def _top(spark, data_dir, counting="document", k=TOP_K, corpus=None, stop=None, min_length=1):
    corpus = corpus if corpus is not None else _corpus(spark, data_dir)
    stop = stop if stop is not None else _stop(spark, data_dir)
    cells = counts.contingency_table(corpus, stop, counting=counting, min_length=min_length)
    return scoring.top_terms(scoring.chi_square_scores(cells), k)


# Corpus and tokens ---------------------------------------------------------------------------


def count_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus size N: every review record counts, repeats and empty texts included."""
    return read_table(spark, data_dir, "reviews").agg(F.count(F.lit(1)).alias("n"))


def project_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review id, label and text of every record, missing values made ``''``."""
    return _corpus(spark, data_dir)


def tokenize_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Folded ASCII-letter tokens of every record, before stop words are removed."""
    return corpus_ops.tokenize_reviews(_corpus(spark, data_dir))


def kept_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence that survives the default stop list, with its position."""
    return corpus_ops.kept_terms(_corpus(spark, data_dir), _stop(spark, data_dir))


def dedupe_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per review id, the earliest delivery; also written as a table."""
    deduped = profile.dedupe_reviews(read_table(spark, data_dir, "reviews"))
    path = work_path(spark, "dedupe_reviews", unique=True)
    deduped.write.parquet(path)
    return spark.read.parquet(path)


# Counting ------------------------------------------------------------------------------------


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of each kept term in each label."""
    return counts.term_counts(_corpus(spark, data_dir), _stop(spark, data_dir))


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records of each label containing each kept term."""
    return counts.document_frequency(_corpus(spark, data_dir), _stop(spark, data_dir))


def term_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index from each kept term to its per-label record counts."""
    return counts.term_postings(document_frequency(spark, data_dir))


def category_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record counts of each pair inside its label (a) and in all other labels (b)."""
    return counts.category_profile(document_frequency(spark, data_dir))


def category_profile_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence counts of each pair inside its label (a) and in all other labels (b)."""
    return counts.category_profile(term_counts(spark, data_dir))


def category_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and kept tokens of every label."""
    return counts.category_totals(_corpus(spark, data_dir), _stop(spark, data_dir))


def contingency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-count 2x2 cells of every observed pair."""
    return counts.contingency_table(_corpus(spark, data_dir), _stop(spark, data_dir))


def contingency_table_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence-count cells with the record count as N (d may be negative)."""
    return counts.contingency_table(
        _corpus(spark, data_dir), _stop(spark, data_dir), counting="occurrence"
    )


def contingency_table_supplied_n(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """Document-count cells with a caller-supplied corpus size."""
    return counts.contingency_table(_corpus(spark, data_dir), _stop(spark, data_dir), n=n)


def global_term_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corpus-wide records, occurrences and labels of each kept term."""
    return counts.global_term_totals(_corpus(spark, data_dir), _stop(spark, data_dir))


# Scoring and selection -----------------------------------------------------------------------


def chi_square_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-mode chi-square of every observed pair."""
    return scoring.chi_square_scores(contingency_table(spark, data_dir))


def chi_square_scores_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence-mode chi-square of every pair, sign kept."""
    return scoring.chi_square_scores(contingency_table_occurrence(spark, data_dir))


def chi_square_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrence-mode scores that fail the job on a zero denominator."""
    return scoring.chi_square_scores(
        contingency_table_occurrence(spark, data_dir), on_zero_denominator="error"
    )


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75 most characteristic terms of each label by document chi-square."""
    return _top(spark, data_dir)


def top_terms_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 75 top terms per label under occurrence counting."""
    return _top(spark, data_dir, counting="occurrence")


def top_terms_min_length(spark: SparkSession, data_dir: str, min_length: int = 2) -> DataFrame:
    """Top 75 per label after dropping terms shorter than ``min_length``."""
    return _top(spark, data_dir, min_length=min_length)


def top_terms_custom_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 per label with the product-word list added to the default stop list."""
    return _top(spark, data_dir, stop=_stop(spark, data_dir, ("default", "products")))


def top_terms_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 per label over one record per review id."""
    return _top(spark, data_dir, corpus=materialize(_distinct_reviews(spark, data_dir), "distinct_reviews"))


def top_terms_summary_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 per label computed from review titles instead of bodies."""
    return _top(spark, data_dir, corpus=_corpus(spark, data_dir, text_col="summary"))


def top_terms_by_product(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Top ``k`` terms of each product, the product code being the label."""
    corpus = _corpus(spark, data_dir, label_col="asin")
    cells = counts.contingency_table(corpus, _stop(spark, data_dir))
    return scoring.top_terms(scoring.chi_square_scores(cells), k).withColumnRenamed(
        "category", "asin"
    )


def top_terms_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 terms of each star rating ('1' to '5', '' when missing)."""
    reviews = _reviews(spark, data_dir).withColumn(
        "rating",
        F.when(F.col("overall").isNull(), F.lit("")).otherwise(
            F.col("overall").cast("long").cast("string")
        ),
    )
    corpus = corpus_ops.project_corpus(reviews, label_col="rating")
    return _top(spark, data_dir, corpus=corpus).withColumnRenamed("category", "rating")


def top_terms_by_helpfulness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 75 terms of reviews readers found helpful, unhelpful or did not rate, each class
    scored against the other two."""
    reviews = _reviews(spark, data_dir).withColumn("helpfulness", helpfulness_label())
    corpus = corpus_ops.project_corpus(reviews, label_col="helpfulness")
    return _top(spark, data_dir, corpus=corpus).withColumnRenamed("category", "helpfulness")


def top_terms_monthly(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Top ``k`` terms per label within each UTC calendar month, each month its own corpus."""
    reviews = _reviews(spark, data_dir)
    corpus = reviews.select(
        utc_month("review_time").alias("month"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("review_text", F.lit("")).alias("text"),
    )
    cells = counts.contingency_table(corpus, _stop(spark, data_dir), scope=["month"])
    scores = scoring.chi_square_scores(cells, scope=["month"])
    return scoring.top_terms(scores, k, scope=["month"])


def term_trend_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly record counts, share and month-over-month change of each label's 75 selected terms."""
    from termrank.operators.trends import term_trend_by_month as trend

    stop = _stop(spark, data_dir)
    corpus = _corpus(spark, data_dir, extra_cols=(utc_month("review_time").alias("month"),))
    top = materialize(_top(spark, data_dir, corpus=corpus, stop=stop), "top_terms")
    return trend(corpus, stop, top)


def term_bursts_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months in which a category's selected term jumps to over twice its average of the
    category's previous three months (and to at least three records)."""
    from termrank.operators.trends import term_bursts

    return term_bursts(term_trend_by_month(spark, data_dir))


def top_terms_by_reviewer(
    spark: SparkSession, data_dir: str, min_reviews: int = 20, k: int = 10
) -> DataFrame:
    """Top ``k`` terms of each reviewer with at least ``min_reviews`` records, scored against
    the whole corpus, with the share of the reviewer's records using each term."""
    from termrank.operators.reviewers import top_terms_by_reviewer as by_reviewer

    corpus = _corpus(spark, data_dir, label_col="reviewer_id")
    return by_reviewer(corpus, _stop(spark, data_dir), min_reviews=min_reviews, k=k)


def sampled_top_terms(
    spark: SparkSession, data_dir: str, fraction: float = 0.5, seed: int = 7
) -> DataFrame:
    """Top 75 per label estimated from a random sample of the records (N = sample size)."""
    records = sampled_records(_reviews(spark, data_dir), fraction, seed)
    return _top(spark, data_dir, corpus=corpus_ops.project_corpus(records))


def sampled_records(reviews: DataFrame, fraction: float, seed: int) -> DataFrame:
    """About ``fraction`` of the records, chosen by a hash of their key and the seed.

    The choice depends on the record alone, so every branch of a plan sees the same sample.
    """
    parts = 1 << 30
    drawn = F.pmod(F.xxhash64("review_id", "arrival_time", F.lit(seed)), F.lit(parts))
    return reviews.where(drawn < round(fraction * parts))


def selected_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct selected terms and how many labels selected each."""
    return scoring.selected_vocabulary(top_terms(spark, data_dir))


def dictionary_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sorted, comma-joined line of every selected term."""
    return scoring.dictionary_line(top_terms(spark, data_dir))


def significant_terms(spark: SparkSession, data_dir: str, q: float = 0.05) -> DataFrame:
    """All terms tied to a label beyond chance, with false discoveries held to ``q`` over all tests."""
    return significance.significant_terms(contingency_table(spark, data_dir), q)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of neighbouring kept terms that stand together far more often than chance."""
    return pairs_of_terms.collocations(_corpus(spark, data_dir), _stop(spark, data_dir))


def term_sentiment_by_rating_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected terms of each label by how much more often high-star than low-star reviews use them."""
    stars = sentiment.rating_class(F.col("overall")).alias("rating_class")
    corpus, stop = _corpus(spark, data_dir, extra_cols=(stars,)), _stop(spark, data_dir)
    top = materialize(_top(spark, data_dir, stop=stop), "top_terms")
    return sentiment.term_shift(corpus, stop, top)


def selection_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Selected terms of each label, and in how many of ten runs, each leaving out a tenth of the
    reviews, they are selected too; repeated records stay in one tenth."""
    from termrank.operators.stability import selection_stability as stability

    part = F.pmod("review_id", F.lit(10)).alias("part")
    return stability(_corpus(spark, data_dir, extra_cols=(part,)), _stop(spark, data_dir), k=TOP_K)


def term_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three short quotes for each selected term, from the reviews that readers found most helpful."""
    from termrank.operators.quotes import term_quotes as quoted

    votes = F.coalesce(F.try_element_at("helpful", F.lit(1)), F.lit(0)).alias("votes")
    reviews = _reviews(spark, data_dir).select("review_id", "arrival_time", "category", "review_text", "helpful")
    records = corpus_ops.project_corpus(profile.dedupe_reviews(reviews), extra_cols=(votes,))
    return quoted(materialize(records, "distinct_reviews"), materialize(top_terms(spark, data_dir), "top_terms"))


def selected_term_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pairs sharing selected terms, with overlap size and Jaccard similarity."""
    return scoring.selected_term_overlap(materialize(top_terms(spark, data_dir), "top_terms"))


def score_summary_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score distribution per label under both counting modes, from one tokenization: the
    pair table with both counts is written once and read by each mode."""
    corpus = _corpus(spark, data_dir)
    pairs = materialize(counts.pair_counts_both_modes(corpus, _stop(spark, data_dir)), "pair_counts")
    doc_cells, occ_cells = counts.contingency_tables_both_modes(pairs, corpus)
    return profile.score_summary_by_category(
        scoring.chi_square_scores(doc_cells), scoring.chi_square_scores(occ_cells)
    )


# Reports -------------------------------------------------------------------------------------


# Raw files -----------------------------------------------------------------------------------


def load_stop_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct trimmed words of every stop list."""
    return stop_lists.load_stop_list(read_table(spark, data_dir, "stop_lines"))


# Profiles ------------------------------------------------------------------------------------


def corpus_stats_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health profile of every label."""
    return profile.corpus_stats_by_category(_corpus(spark, data_dir), _stop(spark, data_dir))


def stopword_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and records each default stop word removes."""
    return profile.stopword_hits(_corpus(spark, data_dir), _stop(spark, data_dir))


def label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels that differ only in case or surrounding white space."""
    return profile.label_variants(read_table(spark, data_dir, "reviews"))


def repeated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Texts shared by several distinct reviews."""
    return profile.repeated_texts(read_table(spark, data_dir, "reviews"))


def misspelt_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rare terms one typing slip away from a word at least 20 times as common."""
    from termrank.operators.spelling import misspelt_terms as misspelt

    return misspelt(_corpus(spark, data_dir), _stop(spark, data_dir))


def reviewer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers who post the same texts as others, directly or through further reviewers."""
    from termrank.operators.reviewers import reviewer_rings as rings

    reviews = _reviews(spark, data_dir).select("review_id", "arrival_time", "reviewer_id", "review_text")
    return rings(profile.dedupe_reviews(reviews).select("reviewer_id", F.col("review_text").alias("text")))


def late_arrivals_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per month and label arriving more than a day after they were written."""
    return profile.late_arrivals_by_category(read_table(spark, data_dir, "reviews"))


def windowed_category_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per label, with records later than two days after the day counted as late."""
    return profile.windowed_category_volume(read_table(spark, data_dir, "reviews"))


def term_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First review time and record count of each kept term in each label."""
    reviews = _reviews(spark, data_dir)
    corpus = reviews.select(
        F.coalesce("category", F.lit("")).alias("category"),
        F.coalesce("review_text", F.lit("")).alias("text"),
        "review_time",
    )
    return profile.term_first_seen(corpus, _stop(spark, data_dir))


# Sketches --------------------------------------------------------------------------------------


def approx_distinct_terms_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of each label (HyperLogLog++, 1% relative standard error)."""
    from termrank.operators.sketches import approx_distinct_terms

    return approx_distinct_terms(_corpus(spark, data_dir), _stop(spark, data_dir))


def approx_review_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of record length in tokens, per label."""
    from termrank.operators.sketches import approx_length_quantiles

    return approx_length_quantiles(_corpus(spark, data_dir))


def approx_term_document_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count-min estimates of per-label record counts of every observed term; the pair counts
    the sketch is folded from are written once and read by its three steps."""
    from termrank.operators.sketches import approx_term_document_counts as estimate

    corpus = _corpus(spark, data_dir)
    stop = _stop(spark, data_dir)
    pairs = materialize(counts.document_frequency(corpus, stop), "document_frequency")
    return estimate(corpus, stop, pairs=pairs)


# Classifiers -----------------------------------------------------------------------------------


def naive_bayes_term_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial naive Bayes over the selected vocabulary: log-probabilities and priors."""
    from termrank.operators.classify import naive_bayes_model

    corpus = _corpus(spark, data_dir)
    stop = _stop(spark, data_dir)
    top = materialize(_top(spark, data_dir, corpus=corpus, stop=stop), "top_terms")
    return naive_bayes_model(corpus, stop, top, k=TOP_K)


def naive_bayes_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted label of every distinct review under the naive Bayes model."""
    from termrank.operators.classify import naive_bayes_predict

    model = materialize(naive_bayes_term_model(spark, data_dir), "naive_bayes_model")
    return naive_bayes_predict(model, _distinct_reviews(spark, data_dir), _stop(spark, data_dir))


def naive_bayes_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-label recall and precision of the naive Bayes predictions on the training reviews."""
    from termrank.operators.classify import classification_quality

    return classification_quality(naive_bayes_predictions(spark, data_dir))


def selection_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy on unseen reviews for several numbers of selected terms per label; every fifth
    review is held out of selection and training."""
    from termrank.operators.classify import accuracy_by_selection_size

    records = materialize(_distinct_reviews(spark, data_dir), "distinct_reviews")
    held_out, stop = F.col("review_id") % 5 == 0, _stop(spark, data_dir)
    train = records.where(~held_out)
    top = _top(spark, data_dir, k=max(SELECTION_SIZES), corpus=train, stop=stop)
    return accuracy_by_selection_size(train, records.where(held_out), stop, top, SELECTION_SIZES)


def logistic_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out quality of a regularised multinomial logistic model on selected-term counts."""
    from termrank.operators.classify import logistic_category_classifier as train_and_score

    corpus = _corpus(spark, data_dir)
    stop = _stop(spark, data_dir)
    records = materialize(_distinct_reviews(spark, data_dir), "distinct_reviews")
    top = materialize(_top(spark, data_dir, corpus=corpus, stop=stop), "top_terms")
    return train_and_score(records, stop, top)


def incremental_term_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every daily arrival batch not yet applied to the stored term document counts."""
    from termrank.plans.incremental import apply_daily_batches

    root = _job_folder(spark, data_dir, "incremental_term_counts")
    return apply_daily_batches(spark, _reviews(spark, data_dir), _stop(spark, data_dir), root)
