"""Runnable jobs: each reads the tables in a folder and returns its result as a DataFrame.

Every job has the signature ``job(spark, tables_dir)``; tuning parameters are
keyword arguments with the engine's defaults. Jobs that store results write
them under a fresh run folder (see :func:`fleetpulse.session.run_folder`) and
return what they wrote, read back.
"""
