"""End-to-end jobs and reports, each a function of a session and input paths."""
