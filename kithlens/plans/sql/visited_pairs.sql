SELECT DISTINCT by_who, what_page FROM access_log
