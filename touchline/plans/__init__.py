"""Jobs: each reads the landing tables under a root folder and returns its result.

DataFrame-level functions (``current_roster``, ``match_records``, ...) hold the
logic; the job functions named after the tables they produce wire them to the
landing tables and to a :class:`~touchline.workspace.Workspace`.
"""
