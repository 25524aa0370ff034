"""Reports on call volume, handle time, IVR menus and callers.

A *session* is one phone call, identified by ``customer_crt_id``. It has *responses* from the phone
system and *legs*, each either handled by an agent or abandoned by the caller.
"""
