"""News article processing: rule-based summaries, company coverage metrics and text models."""
