"""Low-cost transaction summaries: fixed-size sketches and audit sampling."""
