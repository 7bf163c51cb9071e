"""Jobs that have a SQL of the same result statement beside them, for the comparison tests."""

from lexistream.plans import analysis, approx, dashboard, ingest, recommendations, study, upkeep
from lexistream.streaming import daily_counts, deadlines
from lexistream.streaming import jobs as streams

WITH_SQL = {
    "user_top_words": (dashboard.user_top_words_job, dashboard.USER_TOP_WORDS_SQL),
    "user_top_conjugations": (dashboard.user_top_conjugations_job, dashboard.USER_TOP_CONJUGATIONS_SQL),
    "popular_words": (dashboard.popular_words_job, dashboard.POPULAR_WORDS_SQL),
    "top_words_90d": (dashboard.top_words_90d_job, dashboard.TOP_WORDS_90D_SQL),
    "top_conjugations_90d": (dashboard.top_conjugations_90d_job, dashboard.TOP_CONJUGATIONS_90D_SQL),
    "pos_distribution_90d": (dashboard.pos_distribution_90d_job, dashboard.POS_DISTRIBUTION_90D_SQL),
    "checks_over_time_12h": (dashboard.checks_over_time_12h_job, dashboard.CHECKS_OVER_TIME_12H_SQL),
    "daily_checks_90d": (dashboard.daily_checks_90d_job, dashboard.DAILY_CHECKS_90D_SQL),
    "total_checks_90d": (dashboard.total_checks_90d_job, dashboard.TOTAL_CHECKS_90D_SQL),
    "list_users": (dashboard.list_users_job, dashboard.LIST_USERS_SQL),
    "check_store": (dashboard.check_store_job, dashboard.CHECK_STORE_TABLE_SQL),
    "learner_stats_panel": (dashboard.learner_stats_panel_job, dashboard.LEARNER_STATS_PANEL_SQL),
    "relooked_words": (dashboard.relooked_words_job, dashboard.RELOOKED_WORDS_SQL),
    "vocabulary_growth_weekly": (dashboard.vocabulary_growth_weekly_job, dashboard.VOCABULARY_GROWTH_WEEKLY_SQL),
    "route_events": (ingest.route_events_job, ingest.ROUTE_EVENTS_SQL),
    "normalize_text": (ingest.normalize_text_job, ingest.NORMALIZE_TEXT_SQL),
    "has_japanese": (ingest.has_japanese_job, ingest.HAS_JAPANESE_SQL),
    "gate_sentences": (ingest.gate_sentences_job, ingest.GATE_SENTENCES_SQL),
    "gate_outcome_counts": (ingest.gate_outcome_counts_job, ingest.GATE_OUTCOME_COUNTS_SQL),
    "sentence_log_envelopes": (ingest.sentence_log_envelopes_job, ingest.SENTENCE_LOG_ENVELOPES_SQL),
    "redelivery_report": (ingest.redelivery_report_job, ingest.REDELIVERY_REPORT_SQL),
    "arrival_lateness": (ingest.arrival_lateness_job, ingest.ARRIVAL_LATENESS_SQL),
    "latest_sentence_per_id": (ingest.latest_sentence_per_id_job, ingest.LATEST_SENTENCE_PER_ID_SQL),
    "source_labels": (ingest.source_labels_job, ingest.SOURCE_LABELS_SQL),
    "ingest_route_gate": (ingest.ingest_route_gate_job, ingest.INGEST_ROUTE_GATE_SQL),
    "check_sentence_join": (ingest.check_sentence_join_job, ingest.CHECK_SENTENCE_JOIN_SQL),
    "check_display_labels": (ingest.check_display_labels_job, ingest.CHECK_DISPLAY_LABELS_SQL),
    "check_log_replay": (ingest.check_log_replay_job, ingest.CHECK_LOG_REPLAY_SQL),
    "tokenize_sentences": (analysis.tokenize_sentences_job, analysis.TOKENIZE_SENTENCES_SQL),
    "merge_inflections": (analysis.merge_inflections_job, analysis.MERGE_INFLECTIONS_SQL),
    "conjugation_summary": (analysis.conjugation_summary_job, analysis.CONJUGATION_SUMMARY_SQL),
    "analyze_text_atoms": (analysis.analyze_text_atoms_job, analysis.ANALYZE_TEXT_ATOMS_SQL),
    "explode_atoms": (analysis.explode_atoms_job, analysis.EXPLODE_ATOMS_SQL),
    "lexicon_features": (analysis.lexicon_features_job, analysis.LEXICON_FEATURES_SQL),
    "ending_meanings": (analysis.ending_meanings_job, analysis.ENDING_MEANINGS_SQL),
    "corpus_lemma_frequency": (analysis.corpus_lemma_frequency_job, analysis.CORPUS_LEMMA_FREQUENCY_SQL),
    "result_store": (analysis.result_store_job, analysis.RESULT_STORE_SQL),
    "result_outcomes": (analysis.result_outcomes_job, analysis.RESULT_OUTCOMES_SQL),
    "interaction_counts": (recommendations.interaction_counts_job, recommendations.INTERACTION_COUNTS_SQL),
    "interaction_counts_dedup": (recommendations.interaction_counts_dedup_job, recommendations.INTERACTION_COUNTS_DEDUP_SQL),
    "encode_ids": (recommendations.encode_ids_job, recommendations.ENCODE_IDS_SQL),
    "decode_ids": (recommendations.decode_ids_job, recommendations.DECODE_IDS_SQL),
    "collect_recommendations": (recommendations.collect_recommendations_job, recommendations.COLLECT_RECOMMENDATIONS_SQL),
    "recommendation_store": (recommendations.recommendation_store_job, recommendations.RECOMMENDATION_STORE_SQL),
    "serve_recommendations": (recommendations.serve_recommendations_job, recommendations.SERVE_RECOMMENDATIONS_SQL),
    "cold_start_learners": (recommendations.cold_start_learners_job, recommendations.COLD_START_LEARNERS_SQL),
    "recommendation_drift": (recommendations.recommendation_drift_job, recommendations.RECOMMENDATION_DRIFT_SQL),
    "score_labels": (recommendations.score_labels_job, recommendations.SCORE_LABELS_SQL),
    "approx_daily_learners": (approx.approx_daily_learners_job, approx.APPROX_DAILY_LEARNERS_SQL),
    "daily_checks_incremental": (daily_counts.daily_checks_incremental_job, daily_counts.DAILY_CHECKS_INCREMENTAL_SQL),
    "match_results_stream": (deadlines.match_results_stream_job, deadlines.MATCH_RESULTS_STREAM_SQL),
    "compact_stores": (upkeep.compact_stores_job, upkeep.COMPACT_STORES_SQL),
    "resend_lost_sentences": (upkeep.resend_lost_sentences_job, upkeep.RESEND_LOST_SENTENCES_SQL),
    "erase_learner": (upkeep.erase_learner_job, upkeep.ERASE_LEARNER_SQL),
    "lexicon_gaps": (study.lexicon_gaps_job, study.LEXICON_GAPS_SQL),
    "recommendation_examples": (study.recommendation_examples_job, study.RECOMMENDATION_EXAMPLES_SQL),
    "flashcard_export": (study.flashcard_export_job, study.FLASHCARD_EXPORT_SQL),
    "site_difficulty": (study.site_difficulty_job, study.SITE_DIFFICULTY_SQL),
    "words_remembered": (study.words_remembered_job, study.WORDS_REMEMBERED_SQL),
    "vocabulary_forecast": (study.vocabulary_forecast_job, study.VOCABULARY_FORECAST_SQL),
    "gate_stream": (streams.gate_stream_job, streams.GATE_STREAM_SQL),
    "check_store_stream": (streams.check_store_stream_job, streams.CHECK_STORE_STREAM_SQL),
    "daily_checks_stream": (streams.daily_checks_stream_job, streams.DAILY_CHECKS_STREAM_SQL),
    "user_top_words_stream": (streams.user_top_words_stream_job, streams.USER_TOP_WORDS_STREAM_SQL),
}
