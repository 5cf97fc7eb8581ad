"""Whole jobs composed from the operators: staged builds, resumes and delivery views."""
