"""Query plans: each function reads the hazard tables of one folder and
returns the DataFrame of one report or job, lazily."""
