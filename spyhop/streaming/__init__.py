"""Structured Streaming jobs that update tables incrementally as rows arrive.

Each job stores its tables and checkpoint in one folder. When restarted on that folder, it resumes
without losing or duplicating rows.

The user set is static while a job runs, and activity from unknown users is ignored. To pick up new
signups, run the job on a schedule and load the users first; each run stops once it has caught up.
"""
