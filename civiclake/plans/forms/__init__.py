"""Transform questionnaire responses (one row per selected choice) into tables that dashboards can filter on."""
