"""The table operators on Structured Streaming.

The helpers in ``runs`` process everything that has landed and stop; the same
call resumes from its checkpoint once more has landed.
"""
