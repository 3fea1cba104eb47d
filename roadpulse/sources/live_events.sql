SELECT * EXCLUDE (status) FROM {{decoded_messages}} WHERE status = 'ok'
