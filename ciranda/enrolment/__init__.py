"""Enrolment rules: class capacity, age bands, per-centre limits and the waitlist."""
