"""Report plans and the jobs built around them: the eight trade reports,
their one-scan form, audits of the landed lines, corrections, estimates
and models."""
