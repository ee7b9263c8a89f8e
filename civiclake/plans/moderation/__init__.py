"""Spam accounts: moderation metrics and a model for scoring unreviewed accounts."""
