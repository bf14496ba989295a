"""Jobs and reports. Each public ``*_report``/``*_job`` function reads the landed tables of a
folder and returns or writes the result; the DataFrame-level functions beside them do the work."""
