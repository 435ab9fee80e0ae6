SELECT * EXCLUDE (msg_ts), strftime(evn_ts, '%Y%m%d') AS ymd, strftime(evn_ts, '%H') AS hh FROM ${person_events}
