"""Dashboard metrics computed from the marts.

Two rules apply throughout: rates are recomputed from counts, never averaged, and amounts in
different currencies are never summed without conversion.
"""
