"""Batch entry points.

Every job takes a session and `data` (a directory of tables or a `Locations`) and returns its main result.
Jobs that modify data also take `out`: they publish their outputs together under `<out>/<job name>`
and return the result read back from there. `sql` contains an independent reference query for each exact result.
"""
