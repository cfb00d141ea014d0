"""Spark jobs for a network of education centres: enrolment, attendance, staffing and funding."""
