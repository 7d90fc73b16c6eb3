"""Exam scoring and ranking on Spark.

Keeps each candidate's latest answer sheet, flattens and audits its JSON
answers, weights questions by observed difficulty, scores candidates under
six marking schemes and publishes rankings, leaderboards and review tables,
for whole exams or incrementally as new sheets arrive.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark's built-in expressions, so Catalyst plans, prunes and pushes down the
whole job.  Only :mod:`examrank.sources` and :mod:`examrank.plans` read or
write storage.
"""

__version__ = "0.1.0"
