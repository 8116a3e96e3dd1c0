"""Treatment analytics from appointment data, by prescription, patient and employee.

Functions expect DataFrames with the source column names. Most pre-aggregate appointments into date
buckets, so even a hot key like the walk-in prescription has fewer rows than there are calendar days.
"""
