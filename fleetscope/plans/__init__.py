"""Change plans: tables of intended changes, computed instead of applied.

Every plan has the columns instance_id, action, target_id, payload (JSON text) and
status (planned, already_present, not_found or ambiguous).  Nothing here calls or
changes a remote system.
"""
