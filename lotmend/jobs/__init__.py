"""Jobs that execute plans, write the results to an output folder and report counts.

Every job can be interrupted at any point and safely rerun.
"""
