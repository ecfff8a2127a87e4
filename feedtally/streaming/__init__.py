"""Structured Streaming jobs over folders of delivery files.

Conventions shared by every job:

* Input is a folder of delivery files read with the table's declared schema,
  oldest file first, ``files_per_trigger`` files per micro-batch.
* Each job takes its input, output and checkpoint locations, runs with an
  available-now trigger (process what is there, then stop) and can be run again
  on the same checkpoint to resume after a stop, without loss or doubling.
* Redelivered lines are removed by ``line_id`` before any watermark applies.
* Windowed jobs write each window once, when the watermark passes its end.
  To close the last windows of a finite replay, deliver an end-of-input marker:
  a row with a null id and an event time beyond every window (see
  :func:`feedtally.streaming.lines.end_marker`).  The marker's own window never
  closes, so it is never written; jobs that emit per record skip it.  Windowed
  jobs fail on rows delivered after it instead of leaving them out.
"""
