"""Change data capture (CDC): update tables incrementally and retain history that full refreshes would lose.

Change events may be duplicated or arrive out of order. Only `change_id` defines their true order.
"""
