SELECT log_id, server, client, user_name, request_time, method, target, path, status, bytes, referer, agent FROM requests
