"""Every job by name, for the command line.  Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from lexistream.plans import analysis, approx, dashboard, ingest, interactions, recommendations, refresh, study, suggestions, upkeep
from lexistream.streaming import daily_counts, deadlines
from lexistream.streaming import jobs as streams

JOBS = {
    # lookup statistics
    "user_top_words": dashboard.user_top_words_job,
    "user_top_conjugations": dashboard.user_top_conjugations_job,
    "popular_words": dashboard.popular_words_job,
    "top_words_90d": dashboard.top_words_90d_job,
    "top_conjugations_90d": dashboard.top_conjugations_90d_job,
    "pos_distribution_90d": dashboard.pos_distribution_90d_job,
    "checks_over_time_12h": dashboard.checks_over_time_12h_job,
    "daily_checks_90d": dashboard.daily_checks_90d_job,
    "total_checks_90d": dashboard.total_checks_90d_job,
    "list_users": dashboard.list_users_job,
    "check_store": dashboard.check_store_job,
    "learner_stats_panel": dashboard.learner_stats_panel_job,
    "word_checks_dashboard": dashboard.word_checks_dashboard_job,
    "relooked_words": dashboard.relooked_words_job,
    "vocabulary_growth_weekly": dashboard.vocabulary_growth_weekly_job,
    "learner_activity_sessions": interactions.learner_activity_sessions_job,
    # ingest
    "route_events": ingest.route_events_job,
    "normalize_text": ingest.normalize_text_job,
    "has_japanese": ingest.has_japanese_job,
    "gate_sentences": ingest.gate_sentences_job,
    "gate_outcome_counts": ingest.gate_outcome_counts_job,
    "sentence_log_envelopes": ingest.sentence_log_envelopes_job,
    "redelivery_report": ingest.redelivery_report_job,
    "arrival_lateness": ingest.arrival_lateness_job,
    "latest_sentence_per_id": ingest.latest_sentence_per_id_job,
    "source_labels": ingest.source_labels_job,
    "ingest_route_gate": ingest.ingest_route_gate_job,
    "check_sentence_join": ingest.check_sentence_join_job,
    "check_display_labels": ingest.check_display_labels_job,
    "check_log_replay": ingest.check_log_replay_job,
    # sentence analysis
    "tokenize_sentences": analysis.tokenize_sentences_job,
    "merge_inflections": analysis.merge_inflections_job,
    "conjugation_summary": analysis.conjugation_summary_job,
    "analyze_text_atoms": analysis.analyze_text_atoms_job,
    "explode_atoms": analysis.explode_atoms_job,
    "lexicon_features": analysis.lexicon_features_job,
    "ending_meanings": analysis.ending_meanings_job,
    "corpus_lemma_frequency": analysis.corpus_lemma_frequency_job,
    "result_store": analysis.result_store_job,
    "result_outcomes": analysis.result_outcomes_job,
    # clicks, lookups, selections
    "resolve_taps": interactions.resolve_taps_job,
    "taps_to_checks": interactions.taps_to_checks_job,
    "tap_to_learner_stats": interactions.tap_to_learner_stats_job,
    "taps_per_sentence": interactions.taps_per_sentence_job,
    "lookup_results": interactions.lookup_results_job,
    "match_results_deadline": interactions.match_results_deadline_job,
    "debounce_selections": interactions.debounce_selections_job,
    # recommendations
    "interaction_counts": recommendations.interaction_counts_job,
    "interaction_counts_dedup": recommendations.interaction_counts_dedup_job,
    "encode_ids": recommendations.encode_ids_job,
    "decode_ids": recommendations.decode_ids_job,
    "fit_recommender": recommendations.fit_recommender_job,
    "recommend_top10": recommendations.recommend_top10_job,
    "recommend_unseen_top10": recommendations.recommend_unseen_top10_job,
    "recommender_retrain": recommendations.recommender_retrain_job,
    "collect_recommendations": recommendations.collect_recommendations_job,
    "recommendation_store": recommendations.recommendation_store_job,
    "serve_recommendations": recommendations.serve_recommendations_job,
    "cold_start_learners": recommendations.cold_start_learners_job,
    "recommendation_drift": recommendations.recommendation_drift_job,
    "score_labels": recommendations.score_labels_job,
    # words in context, upkeep of the stores and of the recommender
    "compact_stores": upkeep.compact_stores_job,
    "resend_lost_sentences": upkeep.resend_lost_sentences_job,
    "erase_learner": upkeep.erase_learner_job,
    "lexicon_gaps": study.lexicon_gaps_job,
    "recommendation_examples": study.recommendation_examples_job,
    "flashcard_export": study.flashcard_export_job,
    "site_difficulty": study.site_difficulty_job,
    "words_remembered": study.words_remembered_job,
    "vocabulary_forecast": study.vocabulary_forecast_job,
    "related_words": suggestions.related_words_job,
    "practice_sentences": suggestions.practice_sentences_job,
    "evaluate_recommender": refresh.evaluate_recommender_job,
    "refresh_recommendations": refresh.refresh_recommendations_job,
    # streams over a replayed feed
    "gate_stream": streams.gate_stream_job,
    "check_store_stream": streams.check_store_stream_job,
    "daily_checks_stream": streams.daily_checks_stream_job,
    "user_top_words_stream": streams.user_top_words_stream_job,
    "sentence_analysis_stream": streams.sentence_analysis_stream_job,
    "sentence_analysis_restart": streams.sentence_analysis_restart_job,
    "daily_checks_incremental": daily_counts.daily_checks_incremental_job,
    "match_results_stream": deadlines.match_results_stream_job,
    # approximate statistics
    "approx_daily_learners": approx.approx_daily_learners_job,
    "approx_popular_words": approx.approx_popular_words_job,
}
